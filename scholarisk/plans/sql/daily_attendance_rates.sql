-- uses: clean_attendance
SELECT day, count(*) AS students, sum(present) AS present, sum(present) / count(*) AS rate
FROM clean_attendance GROUP BY day
