-- uses: cash_flows
WITH balances AS (
    SELECT *, (sum(flow) OVER (PARTITION BY pozo_id ORDER BY mes))::DOUBLE AS balance
    FROM cash_flows
)
SELECT pozo_id, arg_max(balance, mes) AS final_balance_usd, min(balance) AS lowest_balance_usd,
       min(mes) FILTER (lowest_from_here >= 0) AS payback_mes,
       count(*) FILTER (margen_usd IS NULL) AS months_without_margin
FROM (SELECT *, min(balance) OVER (PARTITION BY pozo_id ORDER BY mes DESC) AS lowest_from_here
      FROM balances)
GROUP BY pozo_id
