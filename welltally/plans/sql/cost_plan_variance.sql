-- uses: silver_costs
WITH lines AS (
    SELECT printf('W%02d', well_no) AS pozo_id, fecha, opex_usd AS opex, capex_usd AS capex,
           (SELECT max(revised_at) FROM cost_plan_revisions AS saved
            WHERE saved.well_no = line.well_no AND saved.fecha = line.fecha
              AND saved.opex_usd IS NOT DISTINCT FROM line.opex_usd
              AND saved.capex_usd IS NOT DISTINCT FROM line.capex_usd) AS saved_at
    FROM cost_plan AS line
    WHERE well_no IS NOT NULL
), in_force AS (
    FROM lines
    QUALIFY row_number() OVER (
        PARTITION BY pozo_id, fecha
        ORDER BY saved_at DESC NULLS LAST, opex DESC NULLS LAST, capex DESC NULLS LAST
    ) = 1
), covered AS (
    SELECT *, unnest(generate_series(
        fecha, least(last_day(fecha), DATE '2025-12-18'), INTERVAL 1 DAY
    )) AS day
    FROM in_force
), planned AS (
    SELECT pozo_id, date_trunc('month', day)::TIMESTAMP AS mes,
           sum(opex) AS planned_opex_usd, sum(capex) AS planned_capex_usd
    FROM (FROM covered QUALIFY fecha = max(fecha) OVER (PARTITION BY pozo_id, day))
    GROUP BY ALL
), spent AS (
    SELECT pozo_id, date_trunc('month', fecha)::TIMESTAMP AS mes,
           sum(opex_usd) AS opex_usd, sum(capex_usd) AS capex_usd
    FROM silver_costs
    WHERE pozo_id IS NOT NULL AND fecha <= DATE '2025-12-18'
    GROUP BY ALL
)
SELECT pozo_id, mes,
       planned_opex_usd, opex_usd, opex_usd - planned_opex_usd AS excess_opex_usd,
       planned_capex_usd, capex_usd, capex_usd - planned_capex_usd AS excess_capex_usd
FROM planned
FULL JOIN spent USING (pozo_id, mes)
