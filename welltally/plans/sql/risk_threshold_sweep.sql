-- uses: labelled_risk_scores
SELECT DISTINCT run_id, risk_score AS threshold,
       (sum(label_riesgo) OVER at_least)::BIGINT AS tp,
       (sum(1 - label_riesgo) OVER at_least)::BIGINT AS fp,
       tp / (tp + fp) AS flag_precision,
       tp / nullif(sum(label_riesgo) OVER (PARTITION BY run_id), 0) AS flag_recall
FROM labelled_risk_scores
WINDOW at_least AS (PARTITION BY run_id ORDER BY risk_score DESC)
