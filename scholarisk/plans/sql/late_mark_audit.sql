-- uses: _parsed_attendance
SELECT day, count(*) AS mark_rows,
       count(*) FILTER (WHERE CAST(recorded_at AS DATE) > day) AS late_rows,
       CAST(coalesce(max(date_diff('day', day, CAST(recorded_at AS DATE))) FILTER (WHERE CAST(recorded_at AS DATE) > day), 0) AS INTEGER) AS max_days_late
FROM _parsed_attendance WHERE day IS NOT NULL GROUP BY day
