SELECT
    cst_id AS customer_id,
    row_number() OVER (ORDER BY min(delivery), cst_id) AS customer_key,
    min(delivery) = 2 AS is_new,
    max(delivery) = 2 AS is_current
FROM (
    SELECT cst_id, 1 AS delivery FROM crm_cust_info
    UNION ALL
    SELECT cst_id, 2 FROM crm_cust_info_next
)
WHERE cst_id IS NOT NULL
GROUP BY cst_id
