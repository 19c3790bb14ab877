-- Distinct score rows with a numeric score; null attempts as 0.
SELECT roll_no, CASE lower(regexp_replace(subject, '^\s+|\s+$', '', 'g')) WHEN 'physics' THEN 'Physics' WHEN 'biology' THEN 'Biology' WHEN 'maths' THEN 'Maths' WHEN 'english' THEN 'English' WHEN 'chemistry' THEN 'Chemistry' WHEN 'geography' THEN 'Geography' WHEN 'history' THEN 'History' ELSE regexp_replace(subject, '^\s+|\s+$', '', 'g') END AS subject, assessment,
       CAST(regexp_replace(score, '^\s+|\s+$', '', 'g') AS DOUBLE) AS score, CAST(coalesce(attempts, 0) AS INTEGER) AS attempts
FROM (SELECT DISTINCT roll_no, subject, assessment, score, attempts FROM assessment_scores) s
WHERE regexp_full_match(regexp_replace(score, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
