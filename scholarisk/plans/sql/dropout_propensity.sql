-- uses: model_feature_table
SELECT roll_no, fee_paid_ratio, payment_delay_days,
       CASE WHEN raw IS NOT NULL THEN least(greatest(raw, 0.05), 0.95) END AS propensity
FROM (SELECT t.*,
             0.15 + 0.3 * total_failed_attempts / greatest(coalesce(mx.f, 1), 1)
             + 0.2 * (100 - attendance_percentage) / 100.0
             + 0.2 * coalesce(1 - fee_paid_ratio, 1.0)
             + 0.15 * marks_below_40 / greatest(coalesce(mx.b, 1), 1)
             + 0.1 * payment_delay_days / greatest(coalesce(mx.d, 1), 1)
             + 0.05 * std_all_marks / greatest(coalesce(mx.s, 1), 1) AS raw
      FROM model_feature_table t,
           (SELECT max(total_failed_attempts) AS f, max(marks_below_40) AS b, max(payment_delay_days) AS d,
                   max(std_all_marks) AS s FROM model_feature_table) mx) p
