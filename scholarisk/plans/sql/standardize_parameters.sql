-- uses: training_rows
SELECT 'avg_all_marks' AS feature, avg(v) AS mean, stddev_pop(v) AS std FROM (SELECT coalesce(CAST(avg_all_marks AS DOUBLE), (SELECT median(CAST(avg_all_marks AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'min_all_marks', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(min_all_marks AS DOUBLE), (SELECT median(CAST(min_all_marks AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'max_all_marks', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(max_all_marks AS DOUBLE), (SELECT median(CAST(max_all_marks AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'std_all_marks', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(std_all_marks AS DOUBLE), (SELECT median(CAST(std_all_marks AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'marks_below_40', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(marks_below_40 AS DOUBLE), (SELECT median(CAST(marks_below_40 AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'marks_below_60', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(marks_below_60 AS DOUBLE), (SELECT median(CAST(marks_below_60 AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'consistency_score', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(consistency_score AS DOUBLE), (SELECT median(CAST(consistency_score AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'total_failed_attempts', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(total_failed_attempts AS DOUBLE), (SELECT median(CAST(total_failed_attempts AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'subjects_with_failures', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(subjects_with_failures AS DOUBLE), (SELECT median(CAST(subjects_with_failures AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'max_failed_in_subject', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(max_failed_in_subject AS DOUBLE), (SELECT median(CAST(max_failed_in_subject AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'failure_rate', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(failure_rate AS DOUBLE), (SELECT median(CAST(failure_rate AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'fee_paid_ratio', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(fee_paid_ratio AS DOUBLE), (SELECT median(CAST(fee_paid_ratio AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'fee_balance', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(fee_balance AS DOUBLE), (SELECT median(CAST(fee_balance AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'fee_balance_ratio', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(fee_balance_ratio AS DOUBLE), (SELECT median(CAST(fee_balance_ratio AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'payment_delay_days', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(payment_delay_days AS DOUBLE), (SELECT median(CAST(payment_delay_days AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'payment_on_time', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(payment_on_time AS DOUBLE), (SELECT median(CAST(payment_on_time AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'payment_delayed', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(payment_delayed AS DOUBLE), (SELECT median(CAST(payment_delayed AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'severely_delayed', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(severely_delayed AS DOUBLE), (SELECT median(CAST(severely_delayed AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'attendance_percentage', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(attendance_percentage AS DOUBLE), (SELECT median(CAST(attendance_percentage AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'low_attendance', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(low_attendance AS DOUBLE), (SELECT median(CAST(low_attendance AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'very_low_attendance', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(very_low_attendance AS DOUBLE), (SELECT median(CAST(very_low_attendance AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'attendance_trend', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(attendance_trend AS DOUBLE), (SELECT median(CAST(attendance_trend AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'age', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(age AS DOUBLE), (SELECT median(CAST(age AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'contact_length', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(contact_length AS DOUBLE), (SELECT median(CAST(contact_length AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
UNION ALL SELECT 'is_female', avg(v), stddev_pop(v) FROM (SELECT coalesce(CAST(is_female AS DOUBLE), (SELECT median(CAST(is_female AS DOUBLE)) FROM training_rows)) AS v FROM training_rows) x
