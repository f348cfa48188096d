SELECT
    file_name,
    source_table,
    count(*) FILTER (verdict = 'accepted') AS accepted_count,
    count(*) FILTER (verdict NOT IN ('accepted', 'skipped')) AS rejected_count,
    count(*) FILTER (verdict = 'skipped') AS skipped_count
FROM judged_lines
GROUP BY file_name, source_table
