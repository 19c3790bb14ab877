-- Raw marks with the day label parsed and presence as 1 or 0.
SELECT roll_no, name, day_label, status, recorded_at,
       CASE WHEN regexp_full_match(regexp_replace(day_label, '^\s+|\s+$', '', 'g'), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(regexp_replace(day_label, '^\s+|\s+$', '', 'g'), '%d-%m-%Y') AS DATE) WHEN regexp_full_match(regexp_replace(day_label, '^\s+|\s+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(regexp_replace(day_label, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(regexp_replace(day_label, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(day_label, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS day,
       CASE WHEN upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('P', '1') THEN 1 ELSE 0 END AS present
FROM attendance_marks
