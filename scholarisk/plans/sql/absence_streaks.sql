-- uses: clean_attendance
SELECT roll_no, min(day) AS first_day, max(day) AS last_day, count(*) AS days_absent, max(day) = any_value(latest) AS ongoing
FROM (
  SELECT *, row_number() OVER (PARTITION BY roll_no ORDER BY day) - row_number() OVER (PARTITION BY roll_no, present ORDER BY day) AS run,
         max(day) OVER (PARTITION BY roll_no) AS latest
  FROM clean_attendance)
WHERE present = 0
GROUP BY roll_no, run
