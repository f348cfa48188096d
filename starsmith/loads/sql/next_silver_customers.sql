SELECT
    cst_id,
    cst_key,
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_marital_status, ' '))], 'n/a')
        AS cst_marital_status,
    coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr,
    cst_create_date
FROM crm_cust_info_next n
WHERE cst_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cst_id
    ORDER BY n.cst_create_date DESC NULLS LAST, n.cst_key NULLS FIRST, n.cst_firstname NULLS FIRST,
        n.cst_lastname NULLS FIRST, n.cst_marital_status NULLS FIRST, n.cst_gndr NULLS FIRST
) = 1
