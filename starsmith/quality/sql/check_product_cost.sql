SELECT prd_id, prd_key, prd_cost, coalesce(prd_cost, 0) < 0 AS fails_in_silver
FROM crm_prd_info
WHERE (prd_cost >= 0) IS NOT TRUE
