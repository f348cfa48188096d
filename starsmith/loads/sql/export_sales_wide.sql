SELECT
    order_number, product_key, customer_key, order_date, shipping_date, due_date,
    sales_amount, quantity, price,
    customer_number, country, gender, marital_status,
    product_number, product_name, category, subcategory, product_line, cost,
    order_year
FROM sales_with_attributes
