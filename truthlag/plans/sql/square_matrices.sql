WITH cells AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, time_stamp) AS window_start, actual, predicted, count(*) AS seen
    FROM counted_outcomes GROUP BY ALL
), classes AS (
    SELECT DISTINCT window_start, unnest([actual, predicted]) AS class_key FROM cells
), grid AS (
    SELECT window_start, a.class_key AS actual, p.class_key AS predicted
    FROM classes a JOIN classes p USING (window_start)
)
SELECT window_start, actual, predicted, coalesce(seen, 0) AS n,
       n / sum(seen) OVER (PARTITION BY window_start, actual) AS row_share
FROM grid LEFT JOIN cells USING (window_start, actual, predicted)
