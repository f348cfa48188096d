SELECT
    row_number() OVER (
        ORDER BY customer_id, country NULLS FIRST, gender, birth_date NULLS FIRST
    ) AS customer_key,
    *
FROM (
    SELECT
        cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_marital_status,
        coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a'), bdate, cst_create_date
    FROM silver_customers
    LEFT JOIN silver_demographics d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(cst_key, ' '))
    LEFT JOIN silver_locations l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(cst_key, ' '))
) matched(
    customer_id, customer_number, firstname, lastname, country, marital_status,
    gender, birth_date, create_date
)
