-- uses: forecast_outcomes
SELECT run_id, count(*) AS n_pairs, sqrt(avg((forecast_bbl - outcome) ** 2)) AS rmse,
       sqrt(avg((oil_bbl - outcome) ** 2)) AS naive_rmse, 1 - rmse / nullif(naive_rmse, 0) AS skill
FROM forecast_outcomes
WHERE oil_bbl IS NOT NULL
GROUP BY run_id
