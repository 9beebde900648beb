SELECT topic, message_id,
       CASE WHEN bool_and(missing) THEN 'undecodable'
            WHEN bool_or(missing) THEN 'missing_field' ELSE 'not_numeric' END AS reason,
       string_agg(field_name, ',' ORDER BY place) FILTER (missing OR not_numeric) AS bad_fields, payload
FROM message_fields GROUP BY topic, message_id, payload HAVING bool_or(missing OR not_numeric)
