WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, time_stamp) AS window_start FROM counted_outcomes
), low AS (
    SELECT window_start, epoch(window_start) / 300 - row_number() OVER (ORDER BY window_start) AS run
    FROM windowed GROUP BY window_start
    HAVING count(*) >= 5 AND 10 * count(*) FILTER (actual = predicted) < 7 * count(*)
), affected AS (
    SELECT *, count(*) FILTER (actual <> predicted) OVER (PARTITION BY run, actual) AS class_errors
    FROM windowed JOIN low USING (window_start)
)
SELECT min(window_start) AS incident_start, max(window_start) + INTERVAL 5 MINUTE AS incident_end,
       count(DISTINCT window_start) AS low_windows, count(*) AS n, avg((actual = predicted)::INT) AS accuracy,
       first(actual ORDER BY class_errors DESC, actual) AS worst_class
FROM affected GROUP BY run
