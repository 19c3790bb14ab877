-- uses: failed_attempts_by_subject
SELECT roll_no, max(failed_attempts) FILTER (WHERE subject = 'Physics') AS failed_in_physics,
       max(failed_attempts) FILTER (WHERE subject = 'Biology') AS failed_in_biology,
       max(failed_attempts) FILTER (WHERE subject = 'Maths') AS failed_in_maths,
       max(failed_attempts) FILTER (WHERE subject = 'English') AS failed_in_english,
       max(failed_attempts) FILTER (WHERE subject = 'Chemistry') AS failed_in_chemistry,
       max(failed_attempts) FILTER (WHERE subject = 'Geography') AS failed_in_geography,
       max(failed_attempts) FILTER (WHERE subject = 'History') AS failed_in_history
FROM failed_attempts_by_subject GROUP BY roll_no
