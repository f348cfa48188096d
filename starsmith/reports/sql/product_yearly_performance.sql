WITH years AS (
    SELECT
        product_key, order_year, product_number,
        coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM sales_with_attributes
    WHERE product_key IS NOT NULL AND order_year IS NOT NULL
    GROUP BY ALL
)
SELECT
    y.*,
    y.sales_amount - earlier.sales_amount AS yearly_change,
    avg(y.sales_amount) OVER (PARTITION BY y.product_key) AS avg_yearly_amount
FROM years y
LEFT JOIN years earlier ON earlier.product_key = y.product_key AND earlier.order_year = y.order_year - 1
