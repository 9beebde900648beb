WITH RECURSIVE minutes AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY producer_id ORDER BY window_start) AS step
    FROM (SELECT producer_id, date_trunc('minute', time_stamp) AS window_start,
                 sum(if(actual = predicted, -1, 3))::BIGINT AS change, count(*) AS seen
          FROM counted_outcomes WHERE producer_id IS NOT NULL GROUP BY ALL)
), levels AS (
    SELECT producer_id, window_start, greatest(change, 0) AS level, seen AS n, step FROM minutes WHERE step = 1
    UNION ALL
    SELECT m.producer_id, m.window_start, greatest(if(level >= 12, 0, level) + change, 0),
           if(level >= 12, 0, n) + seen, m.step
    FROM levels l JOIN minutes m ON m.producer_id = l.producer_id AND m.step = l.step + 1
)
SELECT producer_id, window_start, level, n FROM levels WHERE level >= 12
