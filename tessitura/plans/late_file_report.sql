-- Per file kind and UTC month of production: files, files over 24 hours late and the greatest lag in hours.
WITH b AS (
    SELECT batch_id, split_part(any_value(file_name), '-', 1) AS kind, min(produced_at) AS produced_at,
           (epoch_us(min(received_at)) - epoch_us(min(produced_at))) / 3600000000.0 AS lag_hours
    FROM song_deliveries GROUP BY batch_id
)
SELECT kind, strftime(CAST(epoch_us(produced_at) // 86400000000 AS INTEGER) * INTERVAL 1 DAY + DATE '1970-01-01', '%Y-%m') AS month,
       count(*) AS n_files, count(*) FILTER (WHERE lag_hours > 24) AS n_late, max(lag_hours) AS max_lag_hours
FROM b GROUP BY 1, 2
