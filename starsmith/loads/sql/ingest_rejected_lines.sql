SELECT source_table, file_name, line_text, verdict AS reason
FROM judged_lines
WHERE verdict NOT IN ('accepted', 'skipped')
