-- uses: _scored_configs
SELECT config_id, roll_no, risk_score, CAST(round_even(CAST(round(100 * risk_score, 9) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS risk_percentage,
       CASE WHEN risk_score < 0.4 THEN 'Low' WHEN risk_score < 0.7 THEN 'Medium' ELSE 'High' END AS risk_tier, CASE CASE WHEN risk_score < 0.4 THEN 'Low' WHEN risk_score < 0.7 THEN 'Medium' ELSE 'High' END WHEN 'Low' THEN 'Low Risk. Continue monitoring.' WHEN 'Medium' THEN 'Medium Risk. Mentor check-in needed for specific factor.' ELSE 'High Risk! Immediate intervention and counseling required.' END AS recommendation
FROM (SELECT *, CASE WHEN w_att + w_ass + w_fee + w_attempts = 0 THEN 0.0
            ELSE (w_att * att_factor + w_ass * ass_factor + w_fee * fee_factor + w_attempts * attempts_factor)
                 / (w_att + w_ass + w_fee + w_attempts) END AS risk_score FROM _scored_configs) s
