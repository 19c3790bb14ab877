-- uses: training_rows
SELECT 'avg_all_marks' AS feature, 'numeric' AS kind, CAST(median(avg_all_marks) AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM training_rows
UNION ALL SELECT 'min_all_marks', 'numeric', CAST(median(min_all_marks) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'max_all_marks', 'numeric', CAST(median(max_all_marks) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'std_all_marks', 'numeric', CAST(median(std_all_marks) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'marks_below_40', 'numeric', CAST(median(marks_below_40) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'marks_below_60', 'numeric', CAST(median(marks_below_60) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'consistency_score', 'numeric', CAST(median(consistency_score) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'total_failed_attempts', 'numeric', CAST(median(total_failed_attempts) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'subjects_with_failures', 'numeric', CAST(median(subjects_with_failures) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'max_failed_in_subject', 'numeric', CAST(median(max_failed_in_subject) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'failure_rate', 'numeric', CAST(median(failure_rate) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'fee_paid_ratio', 'numeric', CAST(median(fee_paid_ratio) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'fee_balance', 'numeric', CAST(median(fee_balance) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'fee_balance_ratio', 'numeric', CAST(median(fee_balance_ratio) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'payment_delay_days', 'numeric', CAST(median(payment_delay_days) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'payment_on_time', 'numeric', CAST(median(payment_on_time) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'payment_delayed', 'numeric', CAST(median(payment_delayed) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'severely_delayed', 'numeric', CAST(median(severely_delayed) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'attendance_percentage', 'numeric', CAST(median(attendance_percentage) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'low_attendance', 'numeric', CAST(median(low_attendance) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'very_low_attendance', 'numeric', CAST(median(very_low_attendance) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'attendance_trend', 'numeric', CAST(median(attendance_trend) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'age', 'numeric', CAST(median(age) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'contact_length', 'numeric', CAST(median(contact_length) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'is_female', 'numeric', CAST(median(is_female) AS DOUBLE), NULL FROM training_rows
UNION ALL SELECT 'gender', 'categorical', NULL, 'missing'
UNION ALL SELECT 'email_domain', 'categorical', NULL, 'missing'
UNION ALL SELECT 'parent_email_domain', 'categorical', NULL, 'missing'
