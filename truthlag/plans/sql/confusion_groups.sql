WITH RECURSIVE cells AS (
    SELECT date_trunc('hour', window_start) AS window_start, actual, predicted, sum(n) AS n
    FROM partial_cells GROUP BY ALL
), ends AS (
    SELECT window_start, actual AS one, predicted AS other, n, n AS own FROM cells
    UNION ALL SELECT window_start, predicted, actual, n, 0 FROM cells
), classes AS (
    SELECT window_start, one AS class_key, sum(own) AS total FROM ends GROUP BY ALL
), links AS (
    SELECT e.window_start, one, other
    FROM ends e
    JOIN classes a ON a.window_start = e.window_start AND a.class_key = one
    JOIN classes b ON b.window_start = e.window_start AND b.class_key = other
    GROUP BY ALL HAVING sum(n) >= 2 AND 100 * sum(n) >= 3 * max(a.total + b.total)
), reach AS (
    SELECT window_start, class_key, class_key AS member FROM classes
    UNION
    SELECT r.window_start, class_key, other FROM reach r JOIN links l ON l.window_start = r.window_start AND one = member
)
SELECT window_start, class_key, min(member) AS group_key, count(*) AS group_size FROM reach GROUP BY ALL
