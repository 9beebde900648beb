WITH counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, time_stamp) AS begins, side, class_key, count(*) AS seen
    FROM (SELECT time_stamp, unnest(['actual', 'predicted']) AS side, unnest([actual, predicted]) AS class_key
          FROM counted_outcomes)
    GROUP BY ALL
), compared AS (
    SELECT window_start, side, class_key, sum(if(begins = window_start, seen, 0)) AS here,
           sum(if(begins < window_start, seen, 0)) AS earlier
    FROM (SELECT DISTINCT begins AS window_start FROM counts)
    JOIN counts ON begins BETWEEN window_start - INTERVAL 1 HOUR AND window_start
    GROUP BY window_start, side, class_key
), shares AS (
    SELECT *, here / sum(here) OVER mix AS p, earlier / nullif(sum(earlier) OVER mix, 0) AS q
    FROM compared WINDOW mix AS (PARTITION BY window_start, side)
)
SELECT window_start, side, sum(here)::BIGINT AS n, sum(earlier)::BIGINT AS baseline_n,
       (sum(p * log2(nullif(p, 0))) + sum(q * log2(nullif(q, 0)))) / 2
           - sum((p + q) / 2 * log2((p + q) / 2)) AS divergence,
       count(*) FILTER (earlier = 0) AS new_classes
FROM shares GROUP BY ALL
