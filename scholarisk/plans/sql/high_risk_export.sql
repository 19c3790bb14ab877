-- uses: load_saved_report
SELECT roll_no, name, dropout_probability, dropout_probability_percentage, risk_level, risk_score,
       recommendations, scored_at, tier
FROM load_saved_report WHERE tier = 'High'
