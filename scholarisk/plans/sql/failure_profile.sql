-- uses: clean_exam_marks, failed_attempts_by_subject
SELECT roll_no, sum(failed_attempts) AS total_failed_attempts,
       CAST(count(*) FILTER (WHERE failed_attempts > 0) AS INTEGER) AS subjects_with_failures,
       max(failed_attempts) AS max_failed_in_subject,
       sum(failed_attempts) / (3.0 * (SELECT count(DISTINCT subject) FROM clean_exam_marks)) AS failure_rate
FROM failed_attempts_by_subject GROUP BY roll_no
