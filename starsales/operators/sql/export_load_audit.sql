-- The export's shape and the rows a fresh load would write per star table.
SELECT 'sales_export' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 21 AS column_count,
       ['row_id', 'order_id', 'order_date', 'ship_date', 'ship_mode', 'customer_id', 'customer_name',
        'segment', 'country', 'city', 'state', 'postal_code', 'region', 'product_id', 'category',
        'sub_category', 'product_name', 'sales', 'quantity', 'discount', 'profit'] AS columns
FROM sales_export
UNION ALL
SELECT 'dim_customers', CAST(count(DISTINCT customer_id) AS BIGINT), 8,
       ['customer_id', 'customer_name', 'segment', 'country', 'city', 'state', 'postal_code', 'region']
FROM sales_export
UNION ALL
SELECT 'dim_products', CAST(count(DISTINCT product_id) AS BIGINT), 4,
       ['product_id', 'category', 'sub_category', 'product_name']
FROM sales_export
UNION ALL
SELECT 'fact_orders', CAST(count(*) AS BIGINT), 11,
       ['row_id', 'order_id', 'order_date', 'ship_date', 'ship_mode', 'customer_id', 'product_id',
        'sales', 'quantity', 'discount', 'profit']
FROM sales_export
