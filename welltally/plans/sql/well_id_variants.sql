WITH counts AS (
    SELECT pozo_id, count(*) AS n_lines
    FROM (SELECT pozo_id FROM production_feed UNION ALL SELECT pozo_id FROM cost_feed)
    WHERE pozo_id <> ''
    GROUP BY pozo_id
), narrowed AS (
    -- Full-width characters lie 65248 code points above their ASCII twins.
    SELECT *, array_to_string([
        CASE WHEN unicode(c) BETWEEN 65281 AND 65374 THEN chr(unicode(c) - 65248) ELSE c END
        FOR c IN regexp_extract_all(pozo_id, '[^\s\p{Z}]')
    ], '') AS narrow
    FROM counts
)
SELECT v.pozo_id, upper(narrow) AS suggested_id, v.n_lines,
       coalesce(plain.n_lines, 0) AS suggested_lines
FROM narrowed v
LEFT JOIN counts plain ON plain.pozo_id = upper(narrow)
WHERE narrow <> '' AND upper(narrow) <> v.pozo_id
