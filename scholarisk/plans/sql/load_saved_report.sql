-- Saved rows with normalised tiers and filled percentages.
SELECT roll_no, name, dropout_probability,
       coalesce(dropout_probability_percentage, round_even(risk_score * 100, 2)) AS dropout_probability_percentage,
       risk_level, risk_score, recommendations, scored_at, tier,
       CASE tier WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 END AS tier_rank
FROM (SELECT *, CASE WHEN contains(c, chr(128994)) THEN 'Low' WHEN contains(c, chr(128993)) THEN 'Medium' WHEN contains(c, chr(128308)) THEN 'High' WHEN contains(lower(c), 'high') THEN 'High' WHEN contains(lower(c), 'med') THEN 'Medium' WHEN contains(lower(c), 'low') THEN 'Low' END AS tier FROM (SELECT *, regexp_replace(regexp_replace(risk_level, '[\x{FE0F}\x{200B}\x{200C}\x{200D}\x{FEFF}]', '', 'g'), '^\s+|\s+$', '', 'g') AS c FROM saved_scores) s) t
