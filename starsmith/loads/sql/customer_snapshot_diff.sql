SELECT *, 'insert' AS change_type, NULL::VARCHAR AS changed_columns
FROM next_silver_customers ANTI JOIN silver_customers USING (cst_id)
UNION ALL
SELECT *, 'delete', NULL
FROM silver_customers ANTI JOIN next_silver_customers USING (cst_id)
UNION ALL
SELECT
    n.*,
    'update',
    concat_ws(
        ',',
        if(o.cst_key IS DISTINCT FROM n.cst_key, 'cst_key', NULL),
        if(o.cst_firstname IS DISTINCT FROM n.cst_firstname, 'cst_firstname', NULL),
        if(o.cst_lastname IS DISTINCT FROM n.cst_lastname, 'cst_lastname', NULL),
        if(o.cst_marital_status <> n.cst_marital_status, 'cst_marital_status', NULL),
        if(o.cst_gndr <> n.cst_gndr, 'cst_gndr', NULL),
        if(o.cst_create_date IS DISTINCT FROM n.cst_create_date, 'cst_create_date', NULL)
    ) AS changed
FROM silver_customers o
JOIN next_silver_customers n ON n.cst_id = o.cst_id
WHERE changed <> ''
