-- uses: clean_exam_marks
SELECT roll_no, avg(mark) AS avg_all_marks, min(mark) AS min_all_marks, max(mark) AS max_all_marks,
       stddev_samp(mark) AS std_all_marks,
       count(*) FILTER (WHERE mark < 40) AS marks_below_40,
       count(*) FILTER (WHERE mark < 60) AS marks_below_60,
       1.0 / (1.0 + stddev_samp(mark)) AS consistency_score
FROM clean_exam_marks GROUP BY roll_no
