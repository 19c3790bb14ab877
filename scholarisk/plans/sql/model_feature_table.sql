-- uses: mark_statistics, failure_profile, fee_features, attendance_features, demographic_features
SELECT m.roll_no, m.avg_all_marks, m.min_all_marks, m.max_all_marks, m.std_all_marks, m.marks_below_40,
       m.marks_below_60, m.consistency_score, p.total_failed_attempts, p.subjects_with_failures,
       p.max_failed_in_subject, p.failure_rate, f.fee_paid_ratio, f.fee_balance, f.fee_balance_ratio,
       f.payment_delay_days, f.payment_on_time, f.payment_delayed, f.severely_delayed,
       a.attendance_percentage, a.low_attendance, a.very_low_attendance, a.attendance_trend,
       d.gender, d.age, d.contact_length, d.email_domain, d.is_female, d.parent_email_domain
FROM mark_statistics m
LEFT JOIN failure_profile p ON p.roll_no = m.roll_no
LEFT JOIN fee_features f ON f.roll_no = m.roll_no
LEFT JOIN attendance_features a ON a.roll_no = m.roll_no
LEFT JOIN demographic_features d ON d.roll_no = m.roll_no
