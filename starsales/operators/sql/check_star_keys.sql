-- NULL or repeated primary keys inside the stored star, per table.
SELECT 'fact_orders' AS table_name, CAST(row_id AS VARCHAR) AS key_value,
       CASE WHEN row_id IS NULL THEN 'null' ELSE 'repeated' END AS problem,
       CAST(count(*) AS BIGINT) AS row_count
FROM fact_orders GROUP BY row_id HAVING row_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_customers', customer_id, CASE WHEN customer_id IS NULL THEN 'null' ELSE 'repeated' END,
       CAST(count(*) AS BIGINT)
FROM dim_customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_products', product_id, CASE WHEN product_id IS NULL THEN 'null' ELSE 'repeated' END,
       CAST(count(*) AS BIGINT)
FROM dim_products GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
