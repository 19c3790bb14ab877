-- uses: student_master, clean_assessment_scores
SELECT s.roll_no, 'score' AS series, s.subject, s.score AS value
FROM clean_assessment_scores s
WHERE s.roll_no IN (SELECT roll_no FROM student_master)
  AND s.roll_no IN (SELECT roll_no FROM clean_assessment_scores GROUP BY roll_no HAVING count(*) >= 2)
UNION ALL
SELECT m.roll_no, x.series, NULL, CASE x.series WHEN 'average' THEN m.avg_all_marks ELSE 40.0 END
FROM student_master m CROSS JOIN (VALUES ('average'), ('threshold')) x(series)
WHERE m.roll_no NOT IN (SELECT roll_no FROM clean_assessment_scores GROUP BY roll_no HAVING count(*) >= 2)
