SELECT batch_id, make_timestamp(epoch_us(start_time)) AS start_time,
       make_timestamp(epoch_us(end_time)) AS end_time,
       start_time IS NOT NULL AND end_time IS NOT NULL AS is_committed
FROM batch_ledger
