-- uses: training_rows
SELECT feature, category, CAST(row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS INTEGER) AS position, rows
FROM (SELECT 'gender' AS feature, coalesce(gender, 'missing') AS category, count(*) AS rows FROM training_rows GROUP BY 2
      UNION ALL SELECT 'email_domain', coalesce(email_domain, 'missing'), count(*) FROM training_rows GROUP BY 2
      UNION ALL SELECT 'parent_email_domain', coalesce(parent_email_domain, 'missing'), count(*) FROM training_rows GROUP BY 2) v
