SELECT
    column_name,
    sum(earlier)::BIGINT AS rows_before,
    sum(later)::BIGINT AS rows_after,
    coalesce(sum(earlier) FILTER (field IS NULL), 0)::BIGINT AS nulls_before,
    coalesce(sum(later) FILTER (field IS NULL), 0)::BIGINT AS nulls_after,
    count(field) FILTER (earlier = 0) AS new_values,
    count(field) FILTER (later = 0) AS lost_values,
    sum(abs(earlier * all_later - later * all_earlier))
        / nullif(2 * sum(earlier) * sum(later), 0) AS shifted_share
FROM (
    SELECT
        column_name,
        field,
        count(*) FILTER (NOT is_next) AS earlier,
        count(*) FILTER (is_next) AS later,
        sum(earlier) OVER (PARTITION BY column_name) AS all_earlier,
        sum(later) OVER (PARTITION BY column_name) AS all_later
    FROM (
        SELECT COLUMNS(*)::VARCHAR, false AS is_next FROM crm_cust_info
        UNION ALL
        SELECT COLUMNS(*)::VARCHAR, true FROM crm_cust_info_next
    ) UNPIVOT INCLUDE NULLS (field FOR column_name IN (
        cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
    ))
    GROUP BY column_name, field
)
GROUP BY column_name
