-- uses: clean_roster, subject_scores
SELECT r.roll_no,
       coalesce(a.avg_pos, 0.0) AS avg_all_marks,
       coalesce(a.attempts, 0) AS total_failed_attempts,
       CAST((SELECT count(DISTINCT subject) FROM subject_scores) - coalesce(a.passed, 0) AS INTEGER) AS marks_below_40
FROM clean_roster r
LEFT JOIN (SELECT roll_no, avg(mean_score) FILTER (WHERE mean_score > 0) AS avg_pos, sum(attempts) AS attempts,
                  count(*) FILTER (WHERE mean_score >= 40) AS passed
           FROM subject_scores GROUP BY roll_no) a ON a.roll_no = r.roll_no
