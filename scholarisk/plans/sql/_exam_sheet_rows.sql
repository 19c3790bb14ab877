-- Subject-sheet rows with canonical subjects, exact repeats once, names ignored.
SELECT DISTINCT roll_no, CASE lower(regexp_replace(subject, '^\s+|\s+$', '', 'g')) WHEN 'physics' THEN 'Physics' WHEN 'biology' THEN 'Biology' WHEN 'maths' THEN 'Maths' WHEN 'english' THEN 'English' WHEN 'chemistry' THEN 'Chemistry' WHEN 'geography' THEN 'Geography' WHEN 'history' THEN 'History' ELSE regexp_replace(subject, '^\s+|\s+$', '', 'g') END AS subject, mst1, mst2, mst3, best_of_2, failed_attempts
FROM exam_marks
