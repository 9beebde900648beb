SELECT * FROM data_lines WHERE list_count(features) = 13 AND target IS NOT NULL
