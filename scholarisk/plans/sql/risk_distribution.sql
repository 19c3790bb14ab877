-- uses: latest_saved_scores
SELECT tier, count(*) AS students, 100.0 * count(*) / (SELECT count(*) FROM latest_saved_scores) AS percent
FROM latest_saved_scores WHERE tier IS NOT NULL GROUP BY tier ORDER BY tier
