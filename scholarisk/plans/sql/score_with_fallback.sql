-- uses: latest_saved_scores
SELECT roll_no, dropout_probability AS risk_score, tier AS risk_tier, 'model' AS score_source FROM latest_saved_scores
