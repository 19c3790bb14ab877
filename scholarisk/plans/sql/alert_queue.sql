-- uses: latest_saved_scores
SELECT roll_no, name, tier, dropout_probability, CAST(row_number() OVER (ORDER BY roll_no) AS INTEGER) AS queue_position
FROM (SELECT * FROM latest_saved_scores WHERE tier IN ('Medium', 'High') ORDER BY roll_no LIMIT 3) q
