-- uses: latest_saved_scores
SELECT roll_no, name, dropout_probability, tier, scored_at FROM latest_saved_scores WHERE tier IN ('Medium', 'High')
