SELECT
    cst_gndr AS crm_gender,
    gen AS erp_gender,
    coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender,
    count(*) AS pair_count,
    concat(cst_gndr, gen) IN ('FemaleMale', 'MaleFemale') AS is_conflict
FROM silver_customers
LEFT JOIN silver_demographics ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
GROUP BY cst_gndr, gen
