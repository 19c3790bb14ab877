-- uses: _rule_scored_master
SELECT roll_no, 'attendance' AS factor, att_factor AS value FROM _rule_scored_master
UNION ALL SELECT roll_no, 'assessment', ass_factor FROM _rule_scored_master
UNION ALL SELECT roll_no, 'fee', fee_factor FROM _rule_scored_master
UNION ALL SELECT roll_no, 'attempts', attempts_factor FROM _rule_scored_master
