SELECT batch_id, date_trunc('minute', time_stamp) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end, actual, predicted, count(*) AS n
FROM counted_outcomes WHERE batch_id NOT IN (SELECT batch_id FROM utc_ledger WHERE is_committed)
GROUP BY ALL
