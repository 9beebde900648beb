-- The inner entries of every readable matrix of both matrix topics.
WITH matrices AS (
    SELECT topic, message_id, arrived_at, window_start, window_end,
           try_cast(doc ->> 'confusion_matrix' AS JSON) AS matrix
    FROM json_messages WHERE topic IN ('matrices', 'rollups')
), matrix_rows AS (
    SELECT * EXCLUDE (matrix), unnest(json_keys(matrix)) AS actual, unnest(json_extract(matrix, '$.*')) AS counts
    FROM matrices WHERE json_type(matrix) = 'OBJECT'
), entries AS (
    SELECT * EXCLUDE (counts), unnest(json_keys(counts)) AS predicted, unnest(json_extract(counts, '$.*')) AS entry
    FROM matrix_rows
), numbers AS (
    SELECT *, CASE WHEN entry IS NULL OR json_type(entry) = 'NULL' THEN 0
                   WHEN json_type(entry) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(entry AS DOUBLE)
                   ELSE -1 END AS n
    FROM entries
), unreadable AS (
    SELECT topic, message_id FROM matrix_rows WHERE json_type(counts) IS DISTINCT FROM 'OBJECT'
    UNION SELECT topic, message_id FROM numbers WHERE n NOT BETWEEN 0 AND 1e9 OR n <> floor(n)
)
SELECT topic, message_id, arrived_at, window_start, window_end, actual, predicted, try_cast(n AS BIGINT) AS n
FROM numbers ANTI JOIN unreadable USING (topic, message_id)
