-- uses: forecast_outcomes
SELECT run_id, count(*) AS n_pairs, sqrt(avg((forecast_bbl - outcome) ** 2)) AS rmse,
       avg(forecast_bbl - outcome) AS mean_error
FROM forecast_outcomes
GROUP BY run_id
