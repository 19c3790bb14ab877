SELECT roll_no, scored_at, dropout_probability, CAST(round_even(CAST(round(100 * dropout_probability, 9) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS dropout_probability_percentage,
       CASE WHEN dropout_probability >= 0.7 THEN 'High Risk' WHEN dropout_probability >= 0.5 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_level,
       CASE WHEN dropout_probability >= 0.7 THEN 3 WHEN dropout_probability >= 0.5 THEN 2 ELSE 1 END AS risk_score
FROM saved_scores
