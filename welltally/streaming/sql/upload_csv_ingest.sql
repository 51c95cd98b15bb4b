-- uses: upload_values
SELECT file_path, feed,
       max(value) FILTER (name = 'pozo_id') AS pozo_id,
       max(value) FILTER (name = 'fecha') AS fecha,
       max(value) FILTER (name = 'aceite_bbl') AS aceite_bbl,
       max(value) FILTER (name = 'gas_m3') AS gas_m3,
       max(value) FILTER (name = 'agua_bbl') AS agua_bbl,
       max(value) FILTER (name = 'opex_usd') AS opex_usd,
       max(value) FILTER (name = 'capex_usd') AS capex_usd,
       max(value) FILTER (name = 'precio_usd_bbl') AS precio_usd_bbl,
       string_agg(name || '=' || value, ';' ORDER BY place) FILTER (name NOT IN (
           'pozo_id', 'fecha', 'aceite_bbl', 'gas_m3', 'agua_bbl',
           'opex_usd', 'capex_usd', 'precio_usd_bbl'
       )) AS extra_fields
FROM upload_values
GROUP BY file_path, feed, line_no
