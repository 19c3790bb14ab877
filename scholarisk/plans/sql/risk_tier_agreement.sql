-- uses: latest_saved_scores, _rule_scored_master
SELECT saved_tier, rule_tier, count(*) AS students, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT l.tier AS saved_tier, r.risk_tier AS rule_tier
      FROM latest_saved_scores l JOIN _rule_scored_master r ON r.roll_no = l.roll_no) p
GROUP BY saved_tier, rule_tier
