-- uses: upload_csv_ingest
SELECT * FROM cost_feed
UNION ALL
SELECT pozo_id, fecha, opex_usd, capex_usd, file_path, landed_at
FROM upload_csv_ingest
JOIN csv_uploads USING (file_path, feed)
WHERE feed = 'costs'
