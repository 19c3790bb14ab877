-- uses: student_master
SELECT c.config_id, m.*, greatest(0.0, (c.att_threshold - m.attendance_ratio) / CASE WHEN c.att_threshold = 0 THEN 1.0 ELSE c.att_threshold END) AS att_factor,        greatest(0.0, (c.score_threshold - m.avg_all_marks / 100.0) / CASE WHEN c.score_threshold = 0 THEN 1.0 ELSE c.score_threshold END) AS ass_factor,        greatest(1.0 - m.fee_paid_ratio, least(m.payment_delay_days / c.fee_overdue_days, 1.0)) AS fee_factor,        least(1.0, m.total_failed_attempts / c.max_attempts + 0.1 * m.marks_below_40) AS attempts_factor,
       c.w_att, c.w_ass, c.w_fee, c.w_attempts
FROM student_master m JOIN rule_configs c ON c.fee_overdue_days > 0
