-- uses: gold_monthly_kpis
WITH scenarios AS (
    SELECT *, round(scenario_price * oil_bbl - opex_usd, 2) AS margin
    FROM (SELECT *, unnest([40, 60, 80, 100]) AS scenario_price FROM gold_monthly_kpis)
    WHERE margin IS NOT NULL
)
SELECT mes, scenario_price, count(*) AS n_wells, sum(margin) AS total_margen_usd,
       count(*) FILTER (margin < 0) AS loss_wells,
       coalesce(sum(oil_bbl) FILTER (margin < 0), 0) AS loss_oil_bbl
FROM scenarios
GROUP BY mes, scenario_price
