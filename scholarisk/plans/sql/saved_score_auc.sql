-- uses: latest_saved_scores
SELECT sum(pos) AS positives, sum(neg) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM (SELECT p, pos, neg, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
      FROM (SELECT l.dropout_probability AS p, count(*) FILTER (WHERE o.dropped_out = 1) AS pos,
                   count(*) FILTER (WHERE o.dropped_out = 0) AS neg
            FROM latest_saved_scores l JOIN dropout_outcomes o ON o.roll_no = l.roll_no
            GROUP BY l.dropout_probability) g) c
