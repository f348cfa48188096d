SELECT
    product_key,
    sales_amount,
    sales_rank,
    through / whole AS cumulative_share,
    CASE
        WHEN (through - sales_amount) * 100 < whole * 80 THEN 'A'
        WHEN (through - sales_amount) * 100 < whole * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT
        *,
        row_number() OVER best_first AS sales_rank,
        sum(sales_amount) OVER best_first AS through,
        sum(sales_amount) OVER () AS whole
    FROM report_products
    WHERE sales_amount > 0
    WINDOW best_first AS (ORDER BY sales_amount DESC, product_key)
)
