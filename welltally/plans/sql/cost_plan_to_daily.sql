SELECT printf('W%02d', well_no) AS pozo_id, day::DATE::VARCHAR AS fecha, opex_usd, capex_usd
FROM (
    SELECT *, unnest(generate_series(
        fecha, least(last_day(fecha), DATE '2025-12-18'), INTERVAL 1 DAY
    )) AS day
    FROM cost_plan
)
