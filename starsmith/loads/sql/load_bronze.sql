SELECT
    table_name,
    count(*) FILTER (verdict = 'accepted') AS row_count,
    coalesce(
        sum(len(list_filter(fields, lambda field: field = ''))) FILTER (verdict = 'accepted'), 0
    )::BIGINT AS null_count,
    count(*) FILTER (verdict NOT IN ('accepted', 'skipped')) AS rejected_count
FROM extract_formats
LEFT JOIN judged_lines ON source_table = table_name
GROUP BY table_name
