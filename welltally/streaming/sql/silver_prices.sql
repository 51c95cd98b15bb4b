-- uses: typed_prices
SELECT * FROM typed_prices
QUALIFY row_number() OVER (
    PARTITION BY fecha ORDER BY landed_at, source_file, precio_usd_bbl NULLS LAST
) = 1
