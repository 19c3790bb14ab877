-- uses: clean_roster
SELECT roll_no, CAST(roll_no AS VARCHAR) || ' - ' || name AS label FROM clean_roster
