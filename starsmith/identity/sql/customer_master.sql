WITH
known AS (
    SELECT
        cluster_id,
        cluster_size,
        row_number() OVER (ORDER BY create_date DESC NULLS LAST, customer_key DESC) AS place,
        nullif(nullif(COLUMNS('firstname|lastname|country|marital_status|gender'), ''), 'n/a'),
        birth_date
    FROM customer_identity_clusters
    JOIN dim_customers ON customer_id = cst_id
),
people AS (
    SELECT
        cluster_id AS master_id,
        cluster_size AS id_count,
        arg_min(firstname, place) AS firstname,
        arg_min(lastname, place) AS lastname,
        arg_min(country, place) AS country,
        arg_min(marital_status, place) AS marital_status,
        arg_min(gender, place) AS gender,
        arg_min(birth_date, place) AS birth_date
    FROM known
    GROUP BY ALL
),
bought AS (
    SELECT
        cluster_id AS master_id,
        count(sls_cust_id) AS line_count,
        coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
    FROM customer_identity_clusters
    LEFT JOIN silver_sales ON sls_cust_id = cst_id
    GROUP BY ALL
)
SELECT * FROM people JOIN bought USING (master_id)
