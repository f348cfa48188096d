SELECT DISTINCT bdate, bdate < DATE '1924-01-01' AS fails_in_silver
FROM erp_cust_az12
WHERE bdate NOT BETWEEN DATE '1924-01-01' AND DATE '2025-01-01'
