-- uses: upload_headers, upload_values
WITH headers AS (
    SELECT feed, name, count(DISTINCT file_path) AS n_files
    FROM (SELECT feed, file_path, unnest(names) AS name FROM upload_headers)
    GROUP BY feed, name
), kinds AS (
    SELECT feed, name, count(*) AS n_values,
           CASE WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+')
                              AND try_cast(v AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(regexp_full_match(
                                  v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                              AND isfinite(try_cast(v AS DOUBLE)) IS TRUE) THEN 'double'
                WHEN bool_and(v NOT LIKE '0000%' AND try_cast(
                         regexp_extract(v, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]|$)', 1) AS DATE
                     ) IS NOT NULL) THEN 'date' END AS kind
    FROM (SELECT feed, name, trim(value, ' ') AS v FROM upload_values WHERE value IS NOT NULL)
    GROUP BY feed, name
)
SELECT feed, name AS column_name, n_files, coalesce(n_values, 0) AS n_values,
       coalesce(kind, 'string') AS inferred_type
FROM headers
LEFT JOIN kinds USING (feed, name)
