SELECT o.*
FROM silver_customers o
ANTI JOIN next_silver_customers n
    ON n.cst_id = o.cst_id
    AND coalesce(n.cst_create_date, '-infinity') >= coalesce(o.cst_create_date, '-infinity')
UNION ALL
SELECT n.*
FROM next_silver_customers n
ANTI JOIN silver_customers o
    ON o.cst_id = n.cst_id AND o.cst_create_date > coalesce(n.cst_create_date, '-infinity')
