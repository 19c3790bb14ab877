-- uses: clean_roster
FROM (
WITH students AS (
  SELECT roll_no, name, dob, regexp_replace(lower(trim(name, E' \t\n\r\x0b\x0c')), '[ \t\n\r\x0b\x0c]+', ' ', 'g') AS key FROM clean_roster)
SELECT a.roll_no, b.roll_no AS other_roll_no, a.name, b.name AS other_name,
       CASE WHEN a.key = b.key THEN 0 ELSE levenshtein(a.key, b.key) END AS edits
FROM students a JOIN students b ON a.roll_no < b.roll_no
WHERE a.key <> '' AND b.key <> '' AND (a.dob = b.dob OR a.dob IS NULL OR b.dob IS NULL)
  AND (a.key = b.key OR (least(length(a.key), length(b.key)) >= 8 AND levenshtein(a.key, b.key) <= 2)))
