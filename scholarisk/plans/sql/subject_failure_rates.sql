-- uses: clean_exam_marks
SELECT subject, exam, count(DISTINCT roll_no) AS students, count(*) AS marks, avg(mark) AS mean_mark,
       count(*) FILTER (WHERE mark < 40) AS below_40,
       count(*) FILTER (WHERE mark < 40) / count(*) AS fail_share
FROM clean_exam_marks WHERE mark IS NOT NULL GROUP BY subject, exam
