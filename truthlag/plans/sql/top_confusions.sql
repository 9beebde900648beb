WITH mistakes AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, window_start) AS window_start, actual, predicted, sum(n)::BIGINT AS n
    FROM partial_cells WHERE n > 0 AND actual <> predicted GROUP BY ALL
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY n DESC, actual, predicted))::INT AS place,
       actual, predicted, n, n / sum(n) OVER (PARTITION BY window_start) AS error_share
FROM mistakes QUALIFY place <= 5
