-- uses: training_rows
SELECT label_riesgo, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER () / (count(*) * count(*) OVER ()) AS weight
FROM training_rows
GROUP BY label_riesgo
