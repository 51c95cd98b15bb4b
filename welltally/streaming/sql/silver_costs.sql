-- uses: typed_costs
SELECT * FROM typed_costs
QUALIFY row_number() OVER (
    PARTITION BY pozo_id, fecha
    ORDER BY landed_at, source_file, opex_usd NULLS LAST, capex_usd NULLS LAST
) = 1
