SELECT batch_id, producer_id, time_stamp, prediction, true_label FROM utc_outcomes
WHERE time_stamp IS NULL OR time_stamp >= TIMESTAMP '2025-06-01 03:00:00' - INTERVAL 30 MINUTE
   OR batch_id NOT IN (SELECT batch_id FROM utc_ledger WHERE is_committed)
