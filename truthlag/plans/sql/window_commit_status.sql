WITH windows AS (
    SELECT date_trunc('minute', time_stamp) AS window_start, count(*) AS outcome_rows,
           count(*) FILTER (is_committed IS NOT TRUE) AS pending_rows,
           count(DISTINCT batch_id) FILTER (is_committed IS NOT TRUE) AS pending_batches
    FROM utc_outcomes LEFT JOIN utc_ledger USING (batch_id) WHERE time_stamp IS NOT NULL GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM utc_ledger
           WHERE start_time <= window_start AND end_time >= window_start + INTERVAL 1 MINUTE) AS covering_batches,
       pending_rows = 0 AS complete
FROM windows
