-- uses: gold_monthly_kpis
SELECT later.pozo_id, later.mes,
       later.margen_usd - earlier.margen_usd AS margin_change_usd,
       (later.oil_bbl - earlier.oil_bbl) * earlier.precio_usd_bbl AS volume_effect_usd,
       (later.precio_usd_bbl - earlier.precio_usd_bbl) * later.oil_bbl AS price_effect_usd,
       earlier.opex_usd - later.opex_usd AS opex_effect_usd
FROM gold_monthly_kpis later
JOIN gold_monthly_kpis earlier
  ON earlier.pozo_id = later.pozo_id AND earlier.mes + INTERVAL 1 MONTH = later.mes
WHERE later.margen_usd IS NOT NULL AND earlier.margen_usd IS NOT NULL
