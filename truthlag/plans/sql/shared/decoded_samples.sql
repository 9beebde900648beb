-- Every sample message with its features as texts and, where those are numeric, as numbers.
WITH fields AS (
    SELECT message_id, producer_id, arrived_at, payload, doc ->> 'id' AS id, time_stamp,
           [json_extract_string(doc, '/' || feature) FOR feature IN names] AS texts
    FROM json_messages, (SELECT list(feature ORDER BY place) AS names FROM feature_names)
    WHERE topic = 'samples'
)
SELECT *, [
    CASE WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
    FOR t IN texts
] AS features
FROM fields
