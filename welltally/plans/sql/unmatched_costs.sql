-- uses: silver_costs, monthly_oil
WITH spending AS (
    SELECT pozo_id, date_trunc('month', fecha)::TIMESTAMP AS mes, count(*) AS cost_days,
           sum(opex_usd) AS opex_usd, sum(capex_usd) AS capex_usd
    FROM silver_costs
    GROUP BY ALL
)
SELECT pozo_id, mes,
       CASE WHEN pozo_id IS NULL THEN 'no_well' WHEN mes IS NULL THEN 'no_date'
            WHEN pozo_id NOT IN (SELECT pozo_id FROM monthly_oil) THEN 'unknown_well'
            ELSE 'no_production' END AS reason,
       cost_days, opex_usd, capex_usd
FROM spending
ANTI JOIN monthly_oil USING (pozo_id, mes)
