-- uses: clean_attendance
SELECT roll_no, attendance_percentage,
       CASE WHEN attendance_percentage < 75 THEN 1 ELSE 0 END AS low_attendance,
       CASE WHEN attendance_percentage < 60 THEN 1 ELSE 0 END AS very_low_attendance,
       attendance_percentage / 100.0 AS attendance_trend
FROM (SELECT roll_no, 100.0 * sum(present) / count(*) AS attendance_percentage
      FROM clean_attendance GROUP BY roll_no) a
