SELECT roll_no, count(DISTINCT month) AS months, avg(attendance_pct) AS attendance_percentage,
       CASE WHEN avg(attendance_pct) < 75 THEN 1 ELSE 0 END AS low_attendance,
       CASE WHEN avg(attendance_pct) < 60 THEN 1 ELSE 0 END AS very_low_attendance
FROM (SELECT DISTINCT roll_no, name, month, attendance_pct FROM monthly_attendance) m
GROUP BY roll_no
