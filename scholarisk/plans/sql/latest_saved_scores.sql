-- uses: load_saved_report
SELECT roll_no, name, dropout_probability, tier, tier_rank, scored_at, times_scored
FROM (SELECT *, row_number() OVER (PARTITION BY roll_no ORDER BY scored_at DESC, dropout_probability DESC) AS rn,
             count(*) OVER (PARTITION BY roll_no) AS times_scored
      FROM load_saved_report) l WHERE rn = 1
