WITH live AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, time_stamp) AS window_start, feature, features[place] AS x
    FROM valid_samples CROSS JOIN feature_names
), pooled AS (
    SELECT *, true AS is_live FROM live
    UNION ALL
    SELECT window_start, feature, features[place], false
    FROM usable_rows CROSS JOIN feature_names CROSS JOIN (SELECT DISTINCT window_start FROM live)
    WHERE folder = 'train'
), gaps AS (
    SELECT *, sum(is_live::INT) OVER so_far / sum(is_live::INT) OVER whole
              - sum((NOT is_live)::INT) OVER so_far / nullif(sum((NOT is_live)::INT) OVER whole, 0) AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY window_start, feature), so_far AS (PARTITION BY window_start, feature ORDER BY x)
)
SELECT window_start, feature, count(*) FILTER (is_live) AS n, avg(x) FILTER (is_live) AS mean_value,
       avg(x) FILTER (NOT is_live) AS baseline_mean, max(abs(gap)) AS ks
FROM gaps GROUP BY ALL
