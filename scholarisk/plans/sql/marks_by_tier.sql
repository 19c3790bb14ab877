-- uses: _rule_scored_master
SELECT risk_tier, CASE risk_tier WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END AS tier_rank,
       count(*) AS students, min(avg_all_marks) AS min_mark,
       quantile_cont(avg_all_marks, 0.25) AS q1, quantile_cont(avg_all_marks, 0.5) AS median,
       quantile_cont(avg_all_marks, 0.75) AS q3, max(avg_all_marks) AS max_mark, 40.0 AS pass_mark
FROM _rule_scored_master WHERE avg_all_marks > 0 GROUP BY risk_tier
