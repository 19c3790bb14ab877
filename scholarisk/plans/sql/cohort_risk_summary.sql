-- uses: _rule_scored_master
SELECT department, batch, count(*) AS students,
       count(*) FILTER (WHERE risk_tier = 'Low') AS low_count,
       count(*) FILTER (WHERE risk_tier = 'Medium') AS medium_count,
       count(*) FILTER (WHERE risk_tier = 'High') AS high_count,
       avg(risk_score) AS mean_risk, avg(attendance_ratio) AS mean_attendance,
       count(*) FILTER (WHERE risk_tier = 'High') / count(*) AS high_share
FROM _rule_scored_master GROUP BY department, batch
