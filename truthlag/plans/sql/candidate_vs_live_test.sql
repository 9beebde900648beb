WITH counts AS (
    SELECT true_label,
           count(*) FILTER (prediction = true_label AND class_key = true_label) AS both_right,
           count(*) FILTER (prediction = true_label AND class_key <> true_label) AS only_live,
           count(*) FILTER (prediction <> true_label AND class_key = true_label) AS only_candidate,
           count(*) FILTER (prediction <> true_label AND class_key <> true_label) AS both_wrong
    FROM live_pairs JOIN sample_scores USING (message_id)
    WHERE model_name = 'candidate' AND place = 1 GROUP BY true_label
)
SELECT *, pow(only_live - only_candidate, 2) / nullif(only_live + only_candidate, 0) AS statistic,
       if(statistic > 3.841, if(only_live > only_candidate, 'live', 'candidate'), 'undecided') AS verdict
FROM counts
