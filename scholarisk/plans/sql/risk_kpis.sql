-- uses: latest_saved_scores
SELECT count(*) AS total_students,
       count(*) FILTER (WHERE tier = 'High') AS high_count,
       count(*) FILTER (WHERE tier = 'Medium') AS medium_count,
       count(*) FILTER (WHERE tier = 'Low') AS low_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE tier = 'High') / count(*) END AS high_risk_percent,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE tier = 'High') / count(*) END - 20 AS gap_to_target,
       avg(dropout_probability) AS mean_probability
FROM latest_saved_scores
