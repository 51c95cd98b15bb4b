-- uses: upload_lines, upload_headers
-- The first field of each name on each well-formed data line.
WITH cells AS (
    SELECT file_path, feed, line_no, unnest(names) AS name, nullif(unnest(fields), '') AS value,
           generate_subscripts(names, 1) AS place
    FROM upload_lines
    JOIN upload_headers USING (file_path, feed)
    WHERE line_no > 1 AND len(fields) = len(names)
)
SELECT * FROM cells
QUALIFY place = min(place) OVER (PARTITION BY file_path, line_no, name)
