-- uses: typed_production
SELECT pozo_id, fecha, count(*) AS n_rows,
       count(DISTINCT [aceite_bbl, gas_m3, agua_bbl]) AS n_versions,
       first(aceite_bbl ORDER BY landed_at, source_file, aceite_bbl NULLS LAST) AS kept_oil_bbl,
       min(aceite_bbl) AS min_oil_bbl, max(aceite_bbl) AS max_oil_bbl
FROM typed_production
WHERE pozo_id IS NOT NULL
GROUP BY pozo_id, fecha
HAVING n_versions > 1
