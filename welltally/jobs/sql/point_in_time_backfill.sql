-- uses: typed_production, typed_costs
-- Every close starts again from the raw lines that had landed by then.
WITH closes AS (
    SELECT DISTINCT date_trunc('month', fecha)::TIMESTAMP AS closing,
           closing + INTERVAL 1 MONTH + INTERVAL 5 DAY AS closed_at
    FROM typed_production
), readings AS (
    FROM closes JOIN typed_production ON landed_at < closed_at
    WHERE pozo_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY closing, pozo_id, fecha ORDER BY landed_at, source_file, aceite_bbl, gas_m3
    ) = 1
), cost_lines AS (
    FROM closes JOIN typed_costs ON landed_at < closed_at
    QUALIFY row_number() OVER (
        PARTITION BY closing, pozo_id, fecha ORDER BY landed_at, source_file, opex_usd
    ) = 1
), volumes AS (
    SELECT closing, closed_at, pozo_id, date_trunc('month', fecha)::TIMESTAMP AS mes,
           sum(aceite_bbl::DECIMAL(18, 6)) AS oil, sum(gas_m3::DECIMAL(18, 6)) AS gas
    FROM readings
    GROUP BY ALL
), spending AS (
    SELECT closing, pozo_id, date_trunc('month', fecha)::TIMESTAMP AS mes,
           sum(opex_usd::DECIMAL(18, 6)) AS opex
    FROM cost_lines
    GROUP BY ALL
), kpis AS (
    SELECT *, round(oil, 2)::DOUBLE AS oil_bbl, round(opex, 2)::DOUBLE AS opex_usd,
           round(CASE WHEN oil > 0 THEN opex / oil END::DECIMAL(38, 11), 4)::DOUBLE AS lifting,
           round(CASE WHEN oil > 0 THEN gas / oil END::DECIMAL(38, 11), 4)::DOUBLE AS gor
    FROM volumes
    LEFT JOIN spending USING (closing, pozo_id, mes)
), features AS (
    SELECT pozo_id, mes, closed_at, oil_bbl, opex_usd,
           lag(oil_bbl, 1) OVER well AS oil_bbl_lag1,
           lag(oil_bbl, 2) OVER well AS oil_bbl_lag2,
           lag(oil_bbl, 3) OVER well AS oil_bbl_lag3,
           avg(oil_bbl) OVER (well ROWS 2 PRECEDING) AS oil_bbl_ma3,
           avg(oil_bbl) OVER (well ROWS 5 PRECEDING) AS oil_bbl_ma6,
           stddev_samp(oil_bbl) OVER (well ROWS 2 PRECEDING) AS oil_bbl_std3,
           avg(lifting) OVER (well ROWS 2 PRECEDING) AS lifting_ma3,
           avg(gor) OVER (well ROWS 2 PRECEDING) AS gor_ma3
    FROM kpis
    WINDOW well AS (PARTITION BY closing, pozo_id ORDER BY mes NULLS FIRST)
    QUALIFY mes = closing
)
SELECT *, oil_bbl_lag1 + oil_bbl_lag2 + oil_bbl_lag3 + oil_bbl_ma3 + oil_bbl_ma6 + oil_bbl_std3
          + lifting_ma3 + gor_ma3 IS NOT NULL AS scorable
FROM features
