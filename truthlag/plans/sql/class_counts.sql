WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, time_stamp) AS window_start FROM counted_outcomes
), classes AS (
    SELECT DISTINCT producer_id, window_start, unnest([actual, predicted]) AS class_key FROM windowed
)
SELECT c.producer_id, c.window_start, class_key,
       count(*) FILTER (actual = class_key AND predicted = class_key) AS tp,
       count(*) FILTER (actual <> class_key AND predicted = class_key) AS fp,
       count(*) FILTER (actual = class_key AND predicted <> class_key) AS fn,
       count(*) FILTER (actual <> class_key AND predicted <> class_key) AS tn,
       count(*) AS total, count(*) OVER (PARTITION BY c.producer_id, c.window_start) AS classes
FROM classes c JOIN windowed o ON o.producer_id IS NOT DISTINCT FROM c.producer_id AND o.window_start = c.window_start
GROUP BY c.producer_id, c.window_start, class_key
