-- uses: clean_attendance
FROM (
WITH tests AS (
  SELECT DISTINCT roll_no, subject, score, taken_on FROM class_tests WHERE score IS NOT NULL AND NOT isnan(score)),
held AS (
  SELECT *,
    (SELECT avg(present) FROM clean_attendance c WHERE c.roll_no = a.roll_no AND c.day BETWEEN sent_at::DATE - 28 AND sent_at::DATE - 1) AS attendance_before,
    (SELECT avg(present) FROM clean_attendance c WHERE c.roll_no = a.roll_no AND c.day BETWEEN sent_at::DATE + 1 AND sent_at::DATE + 28) AS attendance_after,
    (SELECT avg(score) FROM tests t WHERE t.roll_no = a.roll_no AND t.taken_on BETWEEN sent_at::DATE - 28 AND sent_at::DATE - 1) AS score_before,
    (SELECT avg(score) FROM tests t WHERE t.roll_no = a.roll_no AND t.taken_on BETWEEN sent_at::DATE + 1 AND sent_at::DATE + 28) AS score_after
  FROM sent_alerts a),
judged AS (
  SELECT *, attendance_after > attendance_before + 1e-9 AS attendance_improved, score_after > score_before + 1e-9 AS score_improved FROM held)
SELECT *, CASE WHEN attendance_improved IS NULL AND score_improved IS NULL THEN NULL
               ELSE coalesce(attendance_improved, false) OR coalesce(score_improved, false) END AS improved
FROM judged)
