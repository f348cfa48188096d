WITH yearly AS (
    SELECT category, product_key, order_year, sum(sales_amount) AS amount, sum(quantity) AS units
    FROM sales_with_attributes
    WHERE product_key IS NOT NULL AND order_year IS NOT NULL AND quantity > 0 AND sales_amount > 0
    GROUP BY ALL
)
SELECT
    coalesce(later.category, earlier.category) AS category,
    coalesce(later.order_year, earlier.order_year + 1) AS order_year,
    sum(earlier.amount)::BIGINT AS previous_amount,
    sum(later.amount)::BIGINT AS sales_amount,
    coalesce(sum(later.amount) FILTER (earlier.amount IS NULL), 0)::BIGINT AS gained_amount,
    coalesce(sum(earlier.amount) FILTER (later.amount IS NULL), 0)::BIGINT AS lost_amount,
    sum(later.units * earlier.amount / earlier.units)
        / sum(earlier.amount) FILTER (later.amount > 0) AS volume_index,
    sum(later.amount) FILTER (earlier.amount > 0)
        / sum(later.units * earlier.amount / earlier.units) AS price_index
FROM yearly later
FULL JOIN yearly earlier
    ON earlier.product_key = later.product_key AND earlier.order_year + 1 = later.order_year
GROUP BY 1, 2
HAVING count(earlier.amount) > 0 AND count(later.amount) > 0
