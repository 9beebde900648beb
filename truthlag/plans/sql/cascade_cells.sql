SELECT width_minutes, time_bucket(to_minutes(width_minutes), time_stamp) AS window_start,
       window_start + to_minutes(width_minutes) AS window_end, actual, predicted, count(*) AS n
FROM counted_outcomes, (VALUES (1), (5), (15)) widths(width_minutes) GROUP BY ALL
