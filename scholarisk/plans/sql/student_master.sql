-- uses: clean_roster, attendance_ratio, assessment_summary, fee_ledger
SELECT r.roll_no, r.name, r.parent_email, r.department, r.batch, r.section,
       coalesce(a.attendance_ratio, 1.0) AS attendance_ratio,
       coalesce(s.avg_all_marks, 0.0) AS avg_all_marks,
       coalesce(s.total_failed_attempts, 0) AS total_failed_attempts,
       coalesce(s.marks_below_40, 0) AS marks_below_40,
       coalesce(f.fee_paid_ratio, 1.0) AS fee_paid_ratio,
       coalesce(f.payment_delay_days, 0) AS payment_delay_days
FROM clean_roster r
LEFT JOIN attendance_ratio a ON a.roll_no = r.roll_no
LEFT JOIN assessment_summary s ON s.roll_no = r.roll_no
LEFT JOIN fee_ledger f ON f.roll_no = r.roll_no
