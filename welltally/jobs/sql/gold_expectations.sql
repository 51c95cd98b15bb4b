-- uses: gold_monthly_kpis
WITH failures AS (
    SELECT count(*) AS n,
           count(*) FILTER (oil_bbl IS NULL OR oil_bbl < 0) AS oil_non_negative,
           count(*) FILTER (opex_usd IS NULL OR opex_usd < 0) AS opex_non_negative,
           count(*) FILTER (precio_usd_bbl <= 0) AS precio_positive_or_null,
           count(*) FILTER (gor < 100 OR gor > 5000) AS gor_reasonable,
           count(*) FILTER (abs(rentabilidad_pct) > 200) AS rentabilidad_range
    FROM gold_monthly_kpis
)
SELECT rule_name, n - failed AS passed, failed
FROM failures UNPIVOT (failed FOR rule_name IN (COLUMNS(* EXCLUDE (n))))
