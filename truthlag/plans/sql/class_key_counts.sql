SELECT time_bucket(INTERVAL 15 MINUTE, time_stamp) AS window_start,
       CASE WHEN prediction IS NULL THEN 'null'
            WHEN NOT isfinite(prediction) THEN 'not_finite'
            WHEN abs(prediction::DOUBLE) >= 2147483648 THEN 'out_of_range'
            ELSE trunc(prediction::DOUBLE)::BIGINT::VARCHAR END AS class_key,
       count(*) AS n, count(*) FILTER (isfinite(prediction) AND prediction <> floor(prediction)) AS fractional
FROM utc_outcomes WHERE time_stamp IS NOT NULL GROUP BY ALL
