WITH cells AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, window_start) AS window_start, actual, predicted, sum(n) AS n
    FROM partial_cells WHERE n > 0 GROUP BY ALL
), shares AS (
    SELECT window_start, n, sum(n) OVER (PARTITION BY window_start) AS total, n / total AS cell,
           sum(n) OVER (PARTITION BY window_start, actual) / total AS of_actual,
           sum(n) OVER (PARTITION BY window_start, predicted) / total AS of_predicted
    FROM cells
)
SELECT window_start, sum(n)::BIGINT AS n, -sum(cell * log2(of_actual)) AS reference_entropy,
       -sum(cell * log2(of_predicted)) AS response_entropy, -sum(cell * log2(cell)) AS joint_entropy,
       joint_entropy - reference_entropy AS conditional_entropy,
       response_entropy - conditional_entropy AS mutual_information,
       mutual_information / nullif(reference_entropy, 0) AS relative_information
FROM shares GROUP BY window_start
