WITH RECURSIVE
numbers AS (
    SELECT DISTINCT cst_id, nullif(upper(rtrim(cst_key, ' ')), '') AS number
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
),
reach(cst_id, reached) AS (
    SELECT cst_id, cst_id FROM numbers
    UNION
    SELECT reach.cst_id, onward.cst_id
    FROM reach
    JOIN numbers here ON here.cst_id = reached
    JOIN numbers onward ON onward.number = here.number
)
SELECT cst_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY cst_id
