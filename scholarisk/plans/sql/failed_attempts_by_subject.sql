-- uses: clean_exam_marks
SELECT roll_no, subject, count(*) FILTER (WHERE mark < 40) AS failed_attempts, count(mark) AS marks
FROM clean_exam_marks GROUP BY roll_no, subject
