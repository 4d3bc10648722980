-- Shared prefix: grid slot arithmetic over `gridded` rows (symbol,
-- interval, open_time and any other columns). Fixed intervals count whole
-- widths from 1970-01-01 UTC, weeks from Monday 1970-01-05, months are
-- calendar months.
widths AS (
    SELECT * FROM (VALUES
        ('1s', 1000), ('1m', 60000), ('3m', 180000), ('5m', 300000), ('15m', 900000), ('30m', 1800000),
        ('1h', 3600000), ('2h', 7200000), ('4h', 14400000), ('6h', 21600000), ('8h', 28800000),
        ('12h', 43200000), ('1d', 86400000), ('3d', 259200000), ('1w', 604800000), ('1M', NULL)
    ) t(label, width)
),
slotted AS (
    SELECT g.*, w.width,
        epoch_ms(g.open_time) AS open_ms,
        CASE WHEN g."interval" = '1M'
             THEN (year(timezone('UTC', g.open_time)) - 1970) * 12 + month(timezone('UTC', g.open_time)) - 1
             ELSE (epoch_ms(g.open_time) - CASE WHEN g."interval" = '1w' THEN 345600000 ELSE 0 END) // w.width
        END AS slot,
        CASE WHEN g."interval" = '1M'
             THEN timezone('UTC', g.open_time) = date_trunc('month', timezone('UTC', g.open_time))
             ELSE (epoch_ms(g.open_time) - CASE WHEN g."interval" = '1w' THEN 345600000 ELSE 0 END) % w.width = 0
        END AS on_grid,
        CASE WHEN g."interval" = '1M'
             THEN epoch_ms(timezone('UTC', date_trunc('month', timezone('UTC', g.open_time)) + INTERVAL 1 MONTH))
             ELSE (epoch_ms(g.open_time) - CASE WHEN g."interval" = '1w' THEN 345600000 ELSE 0 END) // w.width * w.width
                  + CASE WHEN g."interval" = '1w' THEN 345600000 ELSE 0 END + w.width
        END AS next_open_ms
    FROM gridded g JOIN widths w ON w.label = g."interval"
)
