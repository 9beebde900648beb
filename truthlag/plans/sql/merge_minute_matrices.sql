SELECT begins AS window_start, begins + INTERVAL 1 MINUTE AS window_end, actual, predicted,
       sum(n)::BIGINT AS n, count(*) AS messages
FROM (SELECT date_trunc('minute', window_start) AS begins, actual, predicted, n FROM partial_cells WHERE n > 0)
GROUP BY ALL
