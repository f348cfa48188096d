SELECT
    order_year,
    country,
    len(days) AS line_count,
    list_avg(days) AS avg_days,
    days[(len(days) * 50 + 99) // 100] AS median_days,
    days[(len(days) * 95 + 99) // 100] AS p95_days,
    days[-1] AS max_days
FROM (
    SELECT order_year, country, list_sort(list((shipping_date - order_date)::INT)) AS days
    FROM sales_with_attributes
    WHERE shipping_date >= order_date
    GROUP BY order_year, country
)
