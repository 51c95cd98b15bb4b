-- uses: typed_production
SELECT *, min(landed_at) OVER (PARTITION BY pozo_id, fecha) AS first_landed_at
FROM typed_production
WHERE pozo_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY pozo_id, fecha
    ORDER BY landed_at DESC, source_file DESC,
             aceite_bbl DESC NULLS LAST, gas_m3 DESC NULLS LAST, agua_bbl DESC NULLS LAST
) = 1
