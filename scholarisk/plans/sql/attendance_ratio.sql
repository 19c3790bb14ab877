-- uses: clean_attendance
SELECT roll_no, count(*) AS days, sum(present) AS present_days, sum(present) / count(*) AS attendance_ratio
FROM clean_attendance GROUP BY roll_no
