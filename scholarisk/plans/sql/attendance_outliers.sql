-- uses: clean_attendance, clean_roster
FROM (
WITH marked AS (
  SELECT 'class' AS scope, department, batch, section, day, present FROM clean_attendance JOIN clean_roster USING (roll_no)
  UNION ALL
  SELECT 'institution', NULL, NULL, NULL, day, present FROM clean_attendance),
rates AS (
  SELECT scope, department, batch, section, day, count(*) AS students, avg(present) AS rate FROM marked GROUP BY ALL),
held AS (
  SELECT r.scope, r.department, r.batch, r.section, r.day, r.students, r.rate,
         avg(p.rate) AS running_mean, stddev_pop(p.rate) AS deviation, count(p.rate) AS days
  FROM rates r JOIN rates p
    ON p.scope = r.scope AND p.department IS NOT DISTINCT FROM r.department AND p.batch IS NOT DISTINCT FROM r.batch
   AND p.section IS NOT DISTINCT FROM r.section AND p.day BETWEEN r.day - 14 AND r.day - 1
  GROUP BY ALL)
SELECT * EXCLUDE (days), CASE WHEN rate < running_mean THEN 'low' ELSE 'high' END AS direction
FROM held
WHERE days >= 7 AND round(abs(rate - running_mean), 9) > round(2 * deviation, 9))
