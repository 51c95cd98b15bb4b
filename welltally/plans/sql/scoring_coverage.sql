-- uses: gold_features_ml, scorable_rows
SELECT pozo_id, count(*) AS n_months, max(mes) AS last_mes,
       CASE WHEN max(mes) IS NULL OR max(mes) < max(max(mes)) OVER () THEN 'absent'
            WHEN count(*) < 4 THEN 'short_history'
            WHEN pozo_id NOT IN (SELECT pozo_id FROM scorable_rows) THEN 'null_feature'
            ELSE 'scorable' END AS coverage
FROM gold_features_ml
GROUP BY pozo_id
