SELECT file_id, line_no, folder, id, texts AS features, target,
       list_count(d.features) = 13 AND target IS NOT NULL AS usable
FROM data_lines d
