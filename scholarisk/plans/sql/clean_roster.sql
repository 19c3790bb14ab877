-- Latest roster row per roll number, tidy addresses, day-first or ISO birth dates.
SELECT roll_no, name, gender,
       nullif(regexp_replace(student_email, '^\s+|\s+$', '', 'g'), '') AS student_email,
       nullif(regexp_replace(parent_email, '^\s+|\s+$', '', 'g'), '') AS parent_email,
       contact_no, parent_name,
       CASE WHEN regexp_full_match(regexp_replace(dob, '^\s+|\s+$', '', 'g'), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(regexp_replace(dob, '^\s+|\s+$', '', 'g'), '%d-%m-%Y') AS DATE) WHEN regexp_full_match(regexp_replace(dob, '^\s+|\s+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(regexp_replace(dob, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) WHEN regexp_full_match(regexp_replace(dob, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(dob, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS dob,
       department, batch, section, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY roll_no ORDER BY updated_at DESC, name DESC, gender DESC NULLS LAST,
                 student_email DESC NULLS LAST, parent_email DESC NULLS LAST, contact_no DESC NULLS LAST,
                 parent_name DESC NULLS LAST, dob DESC NULLS LAST, department DESC NULLS LAST,
                 batch DESC NULLS LAST, section DESC NULLS LAST) AS rn
      FROM roster) r
WHERE rn = 1
