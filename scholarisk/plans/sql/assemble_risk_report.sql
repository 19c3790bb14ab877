-- uses: model_feature_table, latest_saved_scores, clean_roster
SELECT roll_no, name, dropout_probability, dropout_probability_percentage, risk_level, risk_score,
       attendance_percentage, fee_paid_ratio, total_failed_attempts, avg_all_marks, subjects_with_failures,
       payment_delay_days, marks_below_40, failure_rate, low_attendance, very_low_attendance,
       CASE WHEN advice = '' THEN 'No immediate action required' ELSE advice END AS recommendations
FROM (SELECT *,
        CASE WHEN dropout_probability > 0.7 THEN concat_ws('; ',
                 CASE WHEN attendance_percentage < 75 THEN 'Improve attendance immediately' END,
                 CASE WHEN fee_paid_ratio < 0.8 THEN 'Clear pending fees' END,
                 CASE WHEN total_failed_attempts > 5 THEN 'Academic counseling required' END,
                 CASE WHEN payment_delay_days > 30 THEN 'Payment discipline needed' END)
             WHEN dropout_probability > 0.4 THEN concat_ws('; ',
                 CASE WHEN attendance_percentage < 80 THEN 'Monitor attendance regularly' END,
                 CASE WHEN fee_paid_ratio < 0.9 THEN 'Ensure fee payments are timely' END,
                 CASE WHEN total_failed_attempts > 2 THEN 'Focus on academic improvement' END)
             ELSE '' END AS advice
      FROM (SELECT t.roll_no, r.name, l.dropout_probability,
                   CAST(round_even(CAST(round(100 * l.dropout_probability, 9) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS dropout_probability_percentage,
                   CASE WHEN l.dropout_probability >= 0.7 THEN 'High Risk' WHEN l.dropout_probability >= 0.5 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_level,
                   CASE WHEN l.dropout_probability >= 0.7 THEN 3 WHEN l.dropout_probability >= 0.5 THEN 2 ELSE 1 END AS risk_score,
                   round_even(t.attendance_percentage, 3) AS attendance_percentage,
                   round_even(t.fee_paid_ratio, 3) AS fee_paid_ratio,
                   t.total_failed_attempts, round_even(t.avg_all_marks, 3) AS avg_all_marks,
                   t.subjects_with_failures, t.payment_delay_days, t.marks_below_40,
                   round_even(t.failure_rate, 3) AS failure_rate, t.low_attendance, t.very_low_attendance
            FROM model_feature_table t JOIN latest_saved_scores l ON l.roll_no = t.roll_no
            LEFT JOIN clean_roster r ON r.roll_no = t.roll_no) b) a
