-- uses: upload_lines, upload_headers
WITH counts AS (
    SELECT file_path, count(*) AS lines, count(*) FILTER (len(fields) = len(names)) AS good
    FROM upload_lines
    JOIN upload_headers USING (file_path)
    WHERE line_no > 1
    GROUP BY file_path
), described AS (
    SELECT file_path, feed, coalesce(list_distinct(names), []) AS found,
           CASE feed WHEN 'production' THEN ['pozo_id', 'fecha', 'aceite_bbl', 'gas_m3', 'agua_bbl']
                     WHEN 'costs' THEN ['pozo_id', 'fecha', 'opex_usd', 'capex_usd']
                     WHEN 'prices' THEN ['fecha', 'precio_usd_bbl'] ELSE [] END AS expected,
           first_value(file_path) OVER (
               PARTITION BY csv_text ORDER BY landed_at, file_path
           ) AS original
    FROM csv_uploads
    LEFT JOIN upload_headers USING (file_path, feed)
)
SELECT file_path, feed, coalesce(good, 0) AS good_lines,
       coalesce(lines - good, 0) AS malformed_lines,
       list_aggregate(list_sort(list_filter(expected, lambda n: NOT list_contains(found, n))),
                      'string_agg', ',') AS missing_columns,
       list_aggregate(list_sort(list_filter(found, lambda n: NOT list_contains(expected, n))),
                      'string_agg', ',') AS extra_columns,
       nullif(original, file_path) AS copy_of
FROM described
LEFT JOIN counts USING (file_path)
