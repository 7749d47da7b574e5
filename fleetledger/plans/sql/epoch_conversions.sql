SELECT *, (epoch_us(ts) - ((epoch_us(ts) % 1000) + 1000) % 1000) // 1000 AS millis, epoch_ms(millis) AS stored_as,
       day(ts)::INTEGER AS day_of_month
FROM (SELECT DISTINCT seq, cluster_id, ts FROM worker_requests)
