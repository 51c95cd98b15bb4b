-- uses: production_with_uploads as production_feed, costs_with_uploads as cost_feed
-- uses: prices_with_uploads as price_feed, gold_monthly_kpis
WITH cells AS (
    SELECT *, try_cast(value AS DOUBLE) AS plain,
           CASE WHEN regexp_full_match(value, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(plain) THEN plain END AS number,
           CASE WHEN trim(value, ' ') NOT LIKE '0000%' THEN try_cast(
               regexp_extract(value, '^ *([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]|$)', 1) AS DATE
           ) END AS day
    FROM upload_values
    WHERE feed = 'production'
), lines AS (
    SELECT (
               file_path,
               max(value) FILTER (name = 'pozo_id'),
               max(day) FILTER (name = 'fecha'),
               max(number) FILTER (name = 'aceite_bbl'),
               max(number) FILTER (name = 'gas_m3'),
               max(number) FILTER (name = 'agua_bbl')
           ) AS delivery,
           count(value) FILTER (
               name NOT IN ('pozo_id', 'fecha', 'aceite_bbl', 'gas_m3', 'agua_bbl')
           ) AS new_values,
           max(number) FILTER (name = 'horas') AS horas
    FROM cells
    GROUP BY file_path, line_no
), months AS (
    SELECT pozo_id AS well, date_trunc('month', fecha)::TIMESTAMP AS month,
           coalesce(sum(new_values), 0)::BIGINT AS new_values, sum(horas) AS horas
    FROM silver_production
    LEFT JOIN (SELECT DISTINCT * FROM lines)
        ON delivery IS NOT DISTINCT FROM (source_file, pozo_id, fecha, aceite_bbl, gas_m3, agua_bbl)
    GROUP BY ALL
)
SELECT pozo_id, mes, oil_bbl, gas_m3, agua_bbl, opex_usd, capex_usd, precio_usd_bbl, margen_usd,
       new_values, horas
FROM gold_monthly_kpis
JOIN months ON pozo_id = well AND mes IS NOT DISTINCT FROM month
