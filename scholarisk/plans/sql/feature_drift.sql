-- uses: model_feature_table
FROM (
WITH labelled AS (
  SELECT *, roll_no IN (SELECT roll_no FROM dropout_outcomes) AS training FROM model_feature_table),
numbers AS (
  FROM (SELECT training, round(COLUMNS(* EXCLUDE (roll_no, training, gender, email_domain, parent_email_domain))::DOUBLE, 9) FROM labelled)
  UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (training))))),
texts AS (
  FROM (SELECT training, gender, email_domain, parent_email_domain FROM labelled)
  UNPIVOT INCLUDE NULLS (text FOR feature IN (gender, email_domain, parent_email_domain))),
sizes AS (SELECT count(*) FILTER (training) AS t, count(*) FILTER (NOT training) AS s FROM labelled),
gaps AS (
  SELECT feature, abs(sum(count(*) FILTER (training)) OVER up / any_value(t) - sum(count(*) FILTER (NOT training)) OVER up / any_value(s)) AS gap
  FROM numbers, sizes GROUP BY feature, number WINDOW up AS (PARTITION BY feature ORDER BY number NULLS FIRST)
  UNION ALL
  SELECT feature, abs(count(*) FILTER (training) / any_value(t) - count(*) FILTER (NOT training) / any_value(s)) FROM texts, sizes GROUP BY feature, text)
SELECT feature, any_value(t) AS training_count, any_value(s) AS scoring_count, max(gap) AS drift,
       max(gap) > 1.63 * sqrt(1 / any_value(t) + 1 / any_value(s)) AS drifted
FROM gaps, sizes GROUP BY feature)
