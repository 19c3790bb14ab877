-- uses: latest_saved_scores
SELECT roll_no, dropout_probability, tier, row_number() OVER (ORDER BY dropout_probability DESC, roll_no) AS risk_rank
FROM latest_saved_scores
