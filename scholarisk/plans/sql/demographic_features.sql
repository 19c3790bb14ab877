-- uses: clean_roster
SELECT roll_no, gender,
       CAST(floor(date_diff('day', dob, DATE '2025-04-01') / 365) AS INTEGER) AS age,
       CAST(length(contact_no) AS INTEGER) AS contact_length,
       CASE WHEN contains(student_email, '@') THEN split_part(student_email, '@', 2) END AS email_domain,
       CASE WHEN gender = 'Female' THEN 1 ELSE 0 END AS is_female,
       CASE WHEN contains(parent_email, '@') THEN split_part(parent_email, '@', 2) END AS parent_email_domain
FROM clean_roster
