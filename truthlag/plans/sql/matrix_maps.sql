WITH cells AS (
    SELECT date_trunc('minute', time_stamp) AS window_start, actual, predicted, count(*) AS n
    FROM counted_outcomes GROUP BY ALL
), matrix_rows AS (
    SELECT window_start, actual, map_from_entries(list((predicted, n) ORDER BY predicted)) AS counts, sum(n) AS n
    FROM cells GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       map_from_entries(list((actual, counts) ORDER BY actual)) AS confusion_matrix, sum(n)::BIGINT AS total
FROM matrix_rows GROUP BY ALL
