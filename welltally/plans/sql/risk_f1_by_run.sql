-- uses: labelled_risk_scores
SELECT run_id,
       count(*) FILTER (risk_score >= 0.5 AND label_riesgo = 1) AS tp,
       count(*) FILTER (risk_score >= 0.5 AND label_riesgo = 0) AS fp,
       count(*) FILTER (risk_score < 0.5 AND label_riesgo = 1) AS fn,
       count(*) FILTER (risk_score < 0.5 AND label_riesgo = 0) AS tn,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM labelled_risk_scores
GROUP BY run_id
