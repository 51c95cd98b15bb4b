WITH judged AS (
    SELECT * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at), concat_ws(',',
        CASE WHEN coalesce(pozo_id, '') = '' THEN 'not_null_pozo' END,
        CASE WHEN trim(fecha, ' ') LIKE '0000%' OR try_cast(
            regexp_extract(fecha, '^ *([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]|$)', 1) AS DATE
        ) IS NULL THEN 'not_null_fecha' END,
        CASE WHEN (
            regexp_full_match(aceite_bbl, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(aceite_bbl AS DOUBLE)) AND try_cast(aceite_bbl AS DOUBLE) >= 0
        ) IS NOT TRUE THEN 'oil_non_negative' END
    ) AS failed_rules
    FROM production_feed
)
SELECT * FROM judged WHERE failed_rules <> ''
