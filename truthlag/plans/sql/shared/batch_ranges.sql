SELECT batch_id, count(*) AS outcome_rows, min(date_trunc('minute', time_stamp)) AS true_start,
       max(date_trunc('minute', time_stamp)) + INTERVAL 1 MINUTE AS true_end
FROM utc_outcomes GROUP BY batch_id
