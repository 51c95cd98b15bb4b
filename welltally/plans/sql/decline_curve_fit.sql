-- uses: decline_points
SELECT pozo_id, count(*) AS n_days, min(fecha) AS first_fecha, max(fecha) AS last_fecha,
       exp(regr_intercept(y, t)) AS start_rate_bbl,
       exp(regr_intercept(y, t) + regr_slope(y, t) * max(t)) AS end_rate_bbl,
       1 - exp(regr_slope(y, t)) AS daily_decline
FROM decline_points
GROUP BY pozo_id
