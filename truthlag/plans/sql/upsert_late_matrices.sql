SELECT time_bucket(INTERVAL 15 MINUTE, window_start) AS window_start, actual, predicted, sum(n)::BIGINT AS n,
       count(DISTINCT date_trunc('hour', arrived_at)) AS loads, max(date_trunc('hour', arrived_at)) AS last_load
FROM partial_cells WHERE n > 0 GROUP BY ALL
