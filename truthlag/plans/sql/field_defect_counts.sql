SELECT producer_id, field_name, count(*) AS messages, count(*) FILTER (missing) AS missing,
       count(*) FILTER (not_numeric) AS not_numeric, avg((missing OR not_numeric)::INT) AS defect_share
FROM message_fields WHERE topic = 'samples' GROUP BY ALL
