-- uses: upload_csv_ingest
SELECT * FROM production_feed
UNION ALL
SELECT pozo_id, fecha, aceite_bbl, gas_m3, agua_bbl, file_path, landed_at
FROM upload_csv_ingest
JOIN csv_uploads USING (file_path, feed)
WHERE feed = 'production'
