-- uses: model_feature_table
SELECT t.*, CAST(o.dropped_out AS INTEGER) AS label
FROM model_feature_table t JOIN dropout_outcomes o ON o.roll_no = t.roll_no
