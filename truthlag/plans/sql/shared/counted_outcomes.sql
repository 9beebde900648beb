SELECT batch_id, producer_id, time_stamp, true_label AS actual,
       try_cast(trunc(prediction::DOUBLE) AS BIGINT)::VARCHAR AS predicted
FROM utc_outcomes
WHERE time_stamp IS NOT NULL AND true_label IS NOT NULL AND abs(prediction::DOUBLE) < 2147483648
