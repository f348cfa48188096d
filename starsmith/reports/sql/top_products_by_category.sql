SELECT
    category,
    (row_number() OVER (PARTITION BY category ORDER BY sales_amount DESC, product_key))::INT
        AS sales_rank,
    product_key,
    product_number,
    product_name,
    sales_amount,
    sales_amount / nullif(sum(sales_amount) OVER (PARTITION BY category), 0) AS category_share
FROM (
    SELECT product_key, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM fact_sales
    GROUP BY product_key
)
JOIN dim_products USING (product_key)
QUALIFY sales_rank <= 10
