-- uses: clean_attendance
SELECT roll_no, day, present,
       sum(present) OVER w AS present_so_far, count(*) OVER w AS days_so_far,
       sum(present) OVER w / count(*) OVER w AS running_ratio
FROM clean_attendance
WINDOW w AS (PARTITION BY roll_no ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
