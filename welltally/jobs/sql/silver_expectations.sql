-- uses: silver_production, silver_costs, silver_prices
WITH passes AS (
    SELECT 'silver_production' AS table_name, count(*) AS n,
           count(pozo_id) AS not_null_pozo, count(fecha) AS not_null_fecha,
           count(*) FILTER (aceite_bbl >= 0) AS oil_non_negative
    FROM silver_production
    UNION ALL BY NAME
    SELECT 'silver_costs' AS table_name, count(*) AS n,
           count(pozo_id) AS not_null_pozo, count(fecha) AS not_null_fecha,
           count(*) FILTER (opex_usd >= 0) AS opex_non_negative,
           count(*) FILTER (capex_usd >= 0) AS capex_non_negative
    FROM silver_costs
    UNION ALL BY NAME
    SELECT 'silver_prices' AS table_name, count(*) AS n, count(fecha) AS not_null_fecha,
           count(*) FILTER (precio_usd_bbl > 0) AS price_positive
    FROM silver_prices
)
SELECT table_name, rule_name, passed, n - passed AS failed
FROM passes UNPIVOT (passed FOR rule_name IN (COLUMNS(* EXCLUDE (table_name, n))))
