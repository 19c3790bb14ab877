-- uses: _parsed_attendance
-- One cell per student and day: the latest mark, present winning ties.
SELECT roll_no, day, present, mark_rows, last_recorded AS recorded_at
FROM (SELECT roll_no, day, present, recorded_at,
             count(*) OVER (PARTITION BY roll_no, day) AS mark_rows,
             max(recorded_at) OVER (PARTITION BY roll_no, day) AS last_recorded,
             row_number() OVER (PARTITION BY roll_no, day ORDER BY recorded_at DESC, present DESC) AS rn
      FROM _parsed_attendance WHERE day IS NOT NULL) c
WHERE rn = 1
