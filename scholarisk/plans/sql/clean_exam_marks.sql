-- uses: _exam_sheet_rows
-- Three long rows per sheet row, one per exam.
SELECT roll_no, subject, 'MST1' AS exam, CAST(mst1 AS DOUBLE) AS mark FROM _exam_sheet_rows
UNION ALL SELECT roll_no, subject, 'MST2', CAST(mst2 AS DOUBLE) FROM _exam_sheet_rows
UNION ALL SELECT roll_no, subject, 'MST3', CAST(mst3 AS DOUBLE) FROM _exam_sheet_rows
