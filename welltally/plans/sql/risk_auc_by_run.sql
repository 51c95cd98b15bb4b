-- uses: labelled_risk_scores
-- The Mann-Whitney statistic, from the mid-ranks of the positives.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id ORDER BY risk_score)
              + (count(*) OVER (PARTITION BY run_id, risk_score) - 1) / 2 AS mid_rank
    FROM labelled_risk_scores
)
SELECT run_id,
       count(*) FILTER (label_riesgo = 1) AS n_positive,
       count(*) FILTER (label_riesgo = 0) AS n_negative,
       (sum(mid_rank * label_riesgo) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM ranked
GROUP BY run_id
