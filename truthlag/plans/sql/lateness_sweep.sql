WITH records AS (
    SELECT 'samples' AS topic, arrived_at, message_id, time_stamp FROM valid_samples
    UNION ALL SELECT 'labels', arrived_at, message_id, time_stamp FROM valid_labels
), lags AS (
    SELECT topic, max(epoch_us(time_stamp)) OVER (PARTITION BY topic ORDER BY arrived_at, message_id)
                  - epoch_us(time_stamp) AS behind
    FROM records
)
SELECT topic, allowance_seconds, count(behind) AS records,
       count(*) FILTER (behind > allowance_seconds * 1000000) AS late_records,
       avg((behind > allowance_seconds * 1000000)::INT) AS late_share
FROM (VALUES ('samples'), ('labels')) topics(topic)
CROSS JOIN (VALUES (0), (10), (30), (40), (60), (300), (1800)) allowances(allowance_seconds)
LEFT JOIN lags USING (topic)
GROUP BY topic, allowance_seconds
