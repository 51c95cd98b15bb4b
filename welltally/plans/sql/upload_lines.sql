-- Each non-empty line of each upload, from 1, with its fields; null if its quoting is broken.
WITH files AS (
    SELECT file_path, feed, list_filter(
        string_split(replace(regexp_replace(csv_text, '^\x{FEFF}', ''), e'\r\n', e'\n'), e'\n'),
        lambda line: line <> ''
    ) AS lines
    FROM csv_uploads
)
SELECT file_path, feed, line_no,
       CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') THEN list_transform(
           regexp_extract_all(',' || line, ',("([^"]|"")*"|[^",]*)', 1),
           lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
       ) END AS fields
FROM (SELECT file_path, feed, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
      FROM files)
