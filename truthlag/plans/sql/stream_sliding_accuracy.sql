WITH copies AS (
    SELECT date_trunc('minute', window_start) - to_minutes(back) AS begins, actual, predicted, n AS seen
    FROM partial_cells, range(15) steps(back) WHERE n > 0
)
SELECT begins AS window_start, begins + INTERVAL 15 MINUTE AS window_end, sum(seen)::BIGINT AS n,
       sum(if(actual = predicted, seen, 0))::BIGINT AS correct, correct / n AS accuracy
FROM copies GROUP BY begins
