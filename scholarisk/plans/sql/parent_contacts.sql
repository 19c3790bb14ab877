-- uses: clean_roster
SELECT roll_no, parent_email, coalesce(contains(parent_email, '@'), false) AS deliverable FROM clean_roster
