-- Every line of cost_feed, typed. Timestamps are UTC.
SELECT nullif(pozo_id, '') AS pozo_id,
       CASE WHEN trim(fecha, ' ') NOT LIKE '0000%' THEN try_cast(
           regexp_extract(fecha, '^ *([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]|$)', 1) AS DATE
       ) END AS fecha,
       CASE WHEN regexp_full_match(COLUMNS('opex_usd|capex_usd'),
                                   ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(try_cast(COLUMNS('opex_usd|capex_usd') AS DOUBLE))
            THEN try_cast(COLUMNS('opex_usd|capex_usd') AS DOUBLE) END AS "\0",
       source_file,
       make_timestamp(epoch_us(landed_at)) AS landed_at
FROM cost_feed
