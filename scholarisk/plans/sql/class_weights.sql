-- uses: training_rows
SELECT label, count(*) AS label_rows,
       (SELECT count(*) FROM training_rows) / ((SELECT count(DISTINCT label) FROM training_rows) * count(*)) AS weight
FROM training_rows GROUP BY label
