-- uses: load_saved_report
SELECT * FROM load_saved_report WHERE roll_no IN (SELECT roll_no FROM roster)
