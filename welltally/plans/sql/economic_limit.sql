-- uses: decline_curve_fit, silver_costs, silver_prices
WITH limits AS (
    SELECT pozo_id, avg(opex_usd) / (
        SELECT arg_max(precio_usd_bbl, fecha) FROM silver_prices WHERE precio_usd_bbl > 0
    ) AS limit_rate_bbl
    FROM silver_costs
    WHERE fecha IS NOT NULL
    GROUP BY pozo_id
), wells AS (
    SELECT *, end_rate_bbl <= limit_rate_bbl AS reached, -ln(1 - daily_decline) AS k,
           limit_rate_bbl > 0 AND daily_decline >= 0.000001 AS reachable
    FROM decline_curve_fit
    LEFT JOIN limits USING (pozo_id)
)
SELECT pozo_id, limit_rate_bbl,
       CASE WHEN reached THEN 0
            WHEN reachable THEN ln(end_rate_bbl / limit_rate_bbl) / k END AS days_left,
       CASE WHEN reached THEN 0
            WHEN reachable THEN (end_rate_bbl - limit_rate_bbl) / k END AS remaining_bbl
FROM wells
