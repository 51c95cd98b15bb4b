-- uses: upload_lines
SELECT file_path, feed, list_transform(fields, lambda f: lower(trim(f, ' '))) AS names
FROM upload_lines
WHERE line_no = 1
