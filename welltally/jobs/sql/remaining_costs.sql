SELECT * FROM cost_feed
QUALIFY NOT bool_or(make_timestamp(epoch_us(landed_at))::DATE BETWEEN '2025-08-01' AND '2025-08-07')
    OVER (PARTITION BY source_file)
