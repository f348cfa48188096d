SELECT
    order_year,
    country,
    (rank() OVER (PARTITION BY order_year, country ORDER BY sales_amount DESC))::INT AS sales_rank,
    customer_key,
    customer_id,
    sales_amount
FROM (
    SELECT
        order_year, country, customer_key, customer_id,
        coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM sales_with_attributes
    WHERE customer_key IS NOT NULL AND order_year IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
