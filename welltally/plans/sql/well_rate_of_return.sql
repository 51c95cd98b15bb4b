-- uses: cash_flows
WITH RECURSIVE timed AS (
    SELECT pozo_id, flow::DOUBLE AS flow,
           date_diff('month', min(mes) OVER (PARTITION BY pozo_id), mes) AS t
    FROM cash_flows
    WHERE flow <> 0
), brackets AS (
    SELECT pozo_id, 0 AS halvings, 0.5::DOUBLE AS middle
    FROM timed
    GROUP BY pozo_id
    HAVING round(sum(flow), 2) > 0 AND sum(flow * pow(0.5, t)) < 0
    UNION ALL
    SELECT pozo_id, halvings + 1,
           middle + if(sum(flow * pow(1 + middle, -t)) > 0, 1, -1) * pow(0.5, halvings + 2)
    FROM brackets
    JOIN timed USING (pozo_id)
    WHERE halvings < 50
    GROUP BY pozo_id, halvings, middle
)
SELECT pozo_id, sum(flow)::DOUBLE AS net_cash_usd, max(middle) AS monthly_return
FROM cash_flows
LEFT JOIN (SELECT * FROM brackets WHERE halvings = 50) USING (pozo_id)
GROUP BY pozo_id
