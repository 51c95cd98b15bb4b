-- uses: typed_production
WITH verdicts AS (
    SELECT landed_at, 'valid_oil' AS rule_name, 'warn' AS on_failure, aceite_bbl >= 0 AS ok
    FROM typed_production
    UNION ALL SELECT landed_at, 'not_null_pozo', 'drop', pozo_id IS NOT NULL FROM typed_production
)
SELECT landed_at::DATE AS landing_day, rule_name, on_failure,
       count(*) FILTER (ok) AS passed, count(*) FILTER (ok IS NOT TRUE) AS failed
FROM verdicts
GROUP BY ALL
