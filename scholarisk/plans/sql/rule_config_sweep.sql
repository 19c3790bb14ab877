-- uses: rule_risk_scores
SELECT s.config_id, c.config_name, count(*) AS students,
       count(*) FILTER (WHERE risk_tier = 'Low') AS low_count,
       count(*) FILTER (WHERE risk_tier = 'Medium') AS medium_count,
       count(*) FILTER (WHERE risk_tier = 'High') AS high_count,
       avg(risk_score) AS mean_risk,
       count(*) FILTER (WHERE risk_tier = 'High') / count(*) AS high_share
FROM rule_risk_scores s LEFT JOIN rule_configs c ON c.config_id = s.config_id
GROUP BY s.config_id, c.config_name
