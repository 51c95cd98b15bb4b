-- uses: upload_csv_ingest
SELECT * FROM price_feed
UNION ALL
SELECT fecha, precio_usd_bbl, file_path, landed_at
FROM upload_csv_ingest
JOIN csv_uploads USING (file_path, feed)
WHERE feed = 'prices'
