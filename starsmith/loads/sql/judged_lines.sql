SELECT
    source_table,
    file_name,
    content AS line_text,
    fields,
    CASE
        WHEN line_no = 1 OR content = '' THEN 'skipped'
        WHEN len(fields) <> len(kinds) THEN 'field_count'
        WHEN list_bool_or(list_transform(fields, lambda field, i: field <> '' AND NOT CASE kinds[i]
            WHEN 'int' THEN field SIMILAR TO '[+-]?[0-9]+' AND try_cast(field AS INT) IS NOT NULL
            WHEN 'bigint' THEN
                field SIMILAR TO '[+-]?[0-9]+' AND try_cast(field AS BIGINT) IS NOT NULL
            WHEN 'date' THEN field SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
                AND coalesce(year(try_cast(field AS DATE)) > 0, false)
            ELSE true
        END)) THEN 'bad_value'
        WHEN list_bool_or(
            list_transform(fields, lambda field, i: kinds[i] = 'text' AND length(field) > 50)
        ) THEN 'too_long'
        ELSE 'accepted'
    END AS verdict
FROM (
    SELECT *, regexp_replace(line_text, '\r$', '') AS content, string_split(content, ',') AS fields
    FROM source_file_lines
)
JOIN extract_formats ON table_name = source_table
