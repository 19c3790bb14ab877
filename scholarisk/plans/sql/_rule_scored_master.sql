-- uses: student_master
SELECT *, CAST(round_even(CAST(round(100 * risk_score, 9) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS risk_percentage, CASE WHEN risk_score < 0.4 THEN 'Low' WHEN risk_score < 0.7 THEN 'Medium' ELSE 'High' END AS risk_tier,
       CASE CASE WHEN risk_score < 0.4 THEN 'Low' WHEN risk_score < 0.7 THEN 'Medium' ELSE 'High' END WHEN 'Low' THEN 'Low Risk. Continue monitoring.' WHEN 'Medium' THEN 'Medium Risk. Mentor check-in needed for specific factor.' ELSE 'High Risk! Immediate intervention and counseling required.' END AS recommendation
FROM (SELECT *, (0.3 * att_factor + 0.4 * ass_factor + 0.2 * fee_factor + 0.1 * attempts_factor)
                     / (CAST(0.3 AS DOUBLE) + 0.4 + 0.2 + 0.1) AS risk_score
      FROM (SELECT m.*,
                   greatest(0.0, (0.75 - attendance_ratio) / 0.75) AS att_factor,
                   greatest(0.0, (0.4 - avg_all_marks / 100.0) / 0.4) AS ass_factor,
                   greatest(1.0 - fee_paid_ratio, least(payment_delay_days / 30, 1.0)) AS fee_factor,
                   least(1.0, total_failed_attempts / 5 + 0.1 * marks_below_40) AS attempts_factor
            FROM student_master m) f) s
