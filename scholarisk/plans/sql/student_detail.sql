-- uses: rule_risk_report, clean_roster
SELECT * FROM rule_risk_report WHERE roll_no = (SELECT min(roll_no) FROM clean_roster)
