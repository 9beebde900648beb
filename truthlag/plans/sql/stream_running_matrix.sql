SELECT producer_id, actual, predicted, count(*) AS n, min(time_stamp) AS first_time, max(time_stamp) AS last_time
FROM counted_outcomes GROUP BY ALL
