SELECT
    regexp_replace(d.cid, '^NAS', '', 'i') AS cid,
    if(d.bdate <= DATE '2025-01-01', d.bdate, NULL) AS bdate,
    m.clean_value AS gen
FROM erp_cust_az12 d
JOIN profile_code_mappings m ON m.column_name = 'gen' AND m.raw_value IS NOT DISTINCT FROM d.gen
