-- uses: silver_production, silver_costs, monthly_prices
-- Sums and products are exact decimals, so that halves are rounded as the true values demand.
WITH volumes AS (
    SELECT pozo_id, date_trunc('month', fecha)::TIMESTAMP AS mes,
           sum(aceite_bbl::DECIMAL(18, 6)) AS oil,
           sum(gas_m3::DECIMAL(18, 6)) AS gas,
           sum(agua_bbl::DECIMAL(18, 6)) AS water
    FROM silver_production
    GROUP BY ALL
), spending AS (
    SELECT pozo_id, date_trunc('month', fecha)::TIMESTAMP AS mes,
           sum(opex_usd::DECIMAL(18, 6)) AS opex, sum(capex_usd::DECIMAL(18, 6)) AS capex
    FROM silver_costs
    GROUP BY ALL
), priced AS (
    SELECT *, precio_usd_bbl::DECIMAL(18, 6) AS price, price * oil AS revenue
    FROM volumes
    LEFT JOIN spending USING (pozo_id, mes)
    LEFT JOIN monthly_prices USING (mes)
), ratios AS (
    SELECT *,
           CASE WHEN oil > 0 THEN opex / oil END::DECIMAL(38, 11) AS lifting,
           CASE WHEN oil > 0 THEN gas / oil END::DECIMAL(38, 11) AS gas_to_oil,
           (100 * (revenue - opex) / nullif(revenue, 0))::DECIMAL(38, 11) AS profitability
    FROM priced
)
SELECT pozo_id, mes,
       round(oil, 2)::DOUBLE AS oil_bbl,
       round(gas, 2)::DOUBLE AS gas_m3,
       round(water, 2)::DOUBLE AS agua_bbl,
       round(opex, 2)::DOUBLE AS opex_usd,
       round(capex, 2)::DOUBLE AS capex_usd,
       round(price, 2)::DOUBLE AS precio_usd_bbl,
       round(lifting, 4)::DOUBLE AS lifting_cost_usd_bbl,
       round(revenue, 2)::DOUBLE AS ingreso_usd,
       round(revenue - opex, 2)::DOUBLE AS margen_usd,
       round(gas_to_oil, 4)::DOUBLE AS gor,
       round(profitability, 2)::DOUBLE AS rentabilidad_pct,
       round(sum(oil) OVER to_date, 2)::DOUBLE AS oil_bbl_cum,
       round(sum(capex) OVER to_date, 2)::DOUBLE AS capex_cum
FROM ratios
WINDOW to_date AS (PARTITION BY pozo_id ORDER BY mes NULLS FIRST ROWS UNBOUNDED PRECEDING)
