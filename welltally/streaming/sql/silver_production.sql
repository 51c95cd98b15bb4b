-- uses: typed_production
SELECT * FROM typed_production
WHERE pozo_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY pozo_id, fecha
    ORDER BY landed_at, source_file, aceite_bbl NULLS LAST, gas_m3 NULLS LAST, agua_bbl NULLS LAST
) = 1
