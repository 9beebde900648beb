-- Every data line with its fields found by name through its file's header.
WITH trimmed AS (
    SELECT file_id, line_no, folder, trim(line_text, ' ' || chr(9) || chr(13)) AS text FROM dataset_lines
), named AS (
    SELECT l.file_id, l.line_no, l.folder, [
        nullif(string_split(l.text, ',')[
            len(string_split(h.text, ',')) + 1 - list_position(list_reverse(string_split(h.text, ',')), name)
        ], '')
        FOR name IN names || ['id', 'target']
    ] AS fields
    FROM trimmed l JOIN trimmed h ON l.file_id = h.file_id AND h.line_no = 1,
         (SELECT list(feature ORDER BY place) AS names FROM feature_names)
    WHERE l.line_no > 1 AND l.text <> '' AND l.text <> h.text
)
SELECT file_id, line_no, folder, fields[14] AS id, fields[1:13] AS texts, fields[15] AS target, [
    CASE WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
    FOR t IN fields[1:13]
] AS features
FROM named
