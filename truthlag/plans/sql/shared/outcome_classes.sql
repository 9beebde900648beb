-- One-against-rest counts of the outcomes per window of 1, 5 and 15 minutes and class.
WITH cells AS (
    SELECT width_minutes, time_bucket(to_minutes(width_minutes), time_stamp) AS window_start,
           actual, predicted, count(*)::DOUBLE AS n
    FROM counted_outcomes, (VALUES (1), (5), (15)) widths(width_minutes) GROUP BY ALL
), classes AS (
    SELECT DISTINCT width_minutes, window_start, unnest([actual, predicted]) AS class_key FROM cells
)
SELECT width_minutes, window_start, class_key, sum(n) AS total,
       sum(if(actual = class_key AND predicted = class_key, n, 0)) AS tp,
       sum(if(actual <> class_key AND predicted = class_key, n, 0)) AS fp,
       sum(if(actual = class_key AND predicted <> class_key, n, 0)) AS fn,
       sum(if(actual <> class_key AND predicted <> class_key, n, 0)) AS tn,
       list(n) FILTER ((actual = class_key) <> (predicted = class_key)) AS errors,
       count(*) OVER (PARTITION BY width_minutes, window_start) AS k
FROM classes JOIN cells USING (width_minutes, window_start)
GROUP BY width_minutes, window_start, class_key
