SELECT batch_id,
       CASE WHEN is_committed IS NULL THEN 'unrecorded'
            WHEN NOT is_committed THEN 'incomplete'
            WHEN true_start IS NULL THEN 'no_outcomes'
            WHEN start_time <> true_start OR end_time <> true_end THEN 'range_differs' END AS finding,
       coalesce(outcome_rows, 0) AS outcome_rows, true_start, true_end
FROM batch_ranges FULL JOIN utc_ledger USING (batch_id) WHERE finding IS NOT NULL
