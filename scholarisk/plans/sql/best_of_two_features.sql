-- uses: _exam_sheet_rows
SELECT roll_no, avg(best_of_2) AS avg_best_of_two, min(best_of_2) AS min_best_of_two,
       count(*) FILTER (WHERE best_of_2 < 40) AS best_of_two_below_40,
       count(*) FILTER (WHERE best_of_2 > 80) AS best_of_two_above_80
FROM _exam_sheet_rows GROUP BY roll_no
