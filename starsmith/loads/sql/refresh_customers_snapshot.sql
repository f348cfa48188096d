SELECT *, TIMESTAMP '2025-01-02 00:00:00' AS dwh_create_date FROM next_silver_customers
