SELECT
    table_name,
    CASE
        WHEN load_order = stop THEN 'failed'
        WHEN load_order > stop THEN 'skipped'
        ELSE 'loaded'
    END AS first_status,
    if(first_status = 'loaded', row_count, raw_rows) AS rows_after_stop,
    row_count AS rows_after_restart
FROM (
    SELECT *, min(load_order) FILTER (rejected_count > 10) OVER () AS stop
    FROM load_bronze
    JOIN extract_formats USING (table_name)
    JOIN raw_row_counts USING (table_name)
)
