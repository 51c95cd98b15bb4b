-- uses: silver_production
WITH days AS (
    SELECT *, agua_bbl / (agua_bbl + aceite_bbl) AS cut,
           CASE WHEN landed_at::DATE - fecha BETWEEN 0 AND 365 THEN fecha END AS trusted
    FROM silver_production
    WHERE aceite_bbl >= 0 AND agua_bbl >= 0 AND aceite_bbl + agua_bbl > 0
), points AS (
    SELECT *, trusted - max(trusted) OVER (PARTITION BY pozo_id) AS t FROM days
)
SELECT pozo_id, count(*) AS n_days,
       sum(agua_bbl) / sum(agua_bbl + aceite_bbl) AS water_cut,
       CASE WHEN count(t) > 1 THEN least(greatest(regr_intercept(cut, t), 0), 1) END AS end_water_cut,
       CASE WHEN count(t) > 1 THEN 365 * regr_slope(cut, t) END AS yearly_rise
FROM points
GROUP BY pozo_id
