-- One-against-rest counts per finished matrix message and class.
WITH sides AS (
    SELECT message_id, window_start, window_end, actual, predicted, n::DOUBLE AS n,
           unnest(list_distinct([actual, predicted])) AS class_key
    FROM message_cells WHERE topic = 'rollups'
), counts AS (
    SELECT message_id, window_start, window_end, class_key,
           sum(if(actual = predicted, n, 0)) AS tp,
           sum(if(actual <> class_key, n, 0)) AS fp,
           sum(if(predicted <> class_key, n, 0)) AS fn,
           list(n) FILTER (actual <> predicted AND n > 0) AS errors
    FROM sides GROUP BY ALL
)
SELECT *, sum(tp + fn) OVER matrix AS total, total - tp - fp - fn AS tn, count(*) OVER matrix AS k
FROM counts WINDOW matrix AS (PARTITION BY message_id)
