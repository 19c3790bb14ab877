-- uses: _rule_scored_master
SELECT roll_no, name, attendance_ratio, avg_all_marks, total_failed_attempts, marks_below_40,
       fee_paid_ratio, payment_delay_days, att_factor, ass_factor, fee_factor, attempts_factor,
       risk_score, risk_percentage, risk_tier, recommendation,
       CAST(row_number() OVER (ORDER BY round(risk_score, 12) DESC, roll_no) AS INTEGER) AS risk_rank
FROM _rule_scored_master
