-- The messages of all topics with their payload as a JSON object, null if it is none.
-- Leading zeros of bare numbers are removed first; strings are matched so as to pass over them.
WITH topics AS (
    SELECT 'samples' AS topic, message_id, producer_id, arrived_at, payload FROM sample_messages
    UNION ALL SELECT 'labels', message_id, producer_id, arrived_at, payload FROM label_messages
    UNION ALL SELECT 'matrices', message_id, NULL, arrived_at, payload FROM matrix_messages
    UNION ALL SELECT 'rollups', message_id, NULL, arrived_at, payload FROM rollup_messages
), repaired AS (
    SELECT *, regexp_replace(payload, '("(?:[^"\\]|\\.)*")|([:,\[]\s*-?)0+(\d)', '\1\2\3', 'g') AS text
    FROM topics
), parsed AS (
    SELECT *, CASE WHEN json_type(try_cast(text AS JSON)) = 'OBJECT' THEN try_cast(text AS JSON) END AS doc
    FROM repaired
), timed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
             THEN make_timestamp(epoch_us(try_cast(
                 if(regexp_matches(t, '(Z|[+-]\d\d:\d\d)$'), t, t || 'Z') AS TIMESTAMPTZ)))
        END
        FOR t IN [doc ->> 'time_stamp', doc ->> 'window_start', doc ->> 'window_end']
    ] AS times
    FROM parsed
)
SELECT topic, message_id, producer_id, make_timestamp(epoch_us(arrived_at)) AS arrived_at, payload, doc,
       times[1] AS time_stamp, times[2] AS window_start, times[3] AS window_end
FROM timed
