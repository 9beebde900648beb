SELECT batch_id, start_time, end_time, 'kept' AS action
FROM utc_ledger WHERE is_committed OR batch_id NOT IN (SELECT batch_id FROM outcomes)
UNION ALL
SELECT batch_id, true_start, true_end, if(is_committed IS NULL, 'inserted', 'updated')
FROM batch_ranges LEFT JOIN utc_ledger USING (batch_id)
WHERE is_committed IS NOT TRUE AND true_start IS NOT NULL
