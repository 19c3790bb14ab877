-- uses: clean_assessment_scores
SELECT roll_no, subject, avg(score) AS mean_score, sum(attempts) AS attempts, count(*) AS score_rows
FROM clean_assessment_scores GROUP BY roll_no, subject
