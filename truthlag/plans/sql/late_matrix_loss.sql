WITH totals AS (
    SELECT message_id, arrived_at, window_start AS begins, sum(n) AS n FROM partial_cells GROUP BY ALL
), judged AS (
    SELECT n, time_bucket(INTERVAL 5 MINUTE, begins) AS window_start,
           max(begins) OVER (ORDER BY arrived_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               >= window_start + INTERVAL 5 MINUTE AS lost
    FROM totals
)
SELECT window_start, count(*) AS messages, sum(n)::BIGINT AS total, count(*) FILTER (lost) AS lost_messages,
       sum(if(lost, n, 0))::BIGINT AS lost_total, lost_total / nullif(total, 0) AS lost_share
FROM judged GROUP BY window_start
