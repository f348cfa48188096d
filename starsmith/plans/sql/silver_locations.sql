SELECT translate(l.cid, '-', '') AS cid, m.clean_value AS cntry
FROM erp_loc_a101 l
JOIN profile_code_mappings m ON m.column_name = 'cntry' AND m.raw_value IS NOT DISTINCT FROM l.cntry
