-- uses: labelled_risk_scores
SELECT run_id, least(greatest(floor(risk_score * 10), 0), 9) / 10 AS band_start,
       count(*) AS n_pairs, avg(risk_score) AS mean_score, avg(label_riesgo) AS loss_share
FROM labelled_risk_scores
GROUP BY ALL
