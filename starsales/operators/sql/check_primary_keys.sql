-- Keys a load of the export would leave null, repeated, or already stored.
WITH k AS (
    SELECT CASE WHEN regexp_full_match(row_id, '[0-9]+') THEN TRY_CAST(row_id AS BIGINT) END AS key FROM sales_export
), kc AS (
    SELECT key, count(*) AS row_count FROM k GROUP BY key
)
SELECT 'fact_orders' AS table_name, CAST(NULL AS VARCHAR) AS key_value, 'null' AS problem,
       CAST(row_count AS BIGINT) AS row_count
FROM kc WHERE key IS NULL
UNION ALL
SELECT 'fact_orders', CAST(key AS VARCHAR), 'repeated', CAST(row_count AS BIGINT)
FROM kc WHERE key IS NOT NULL AND row_count > 1
UNION ALL
SELECT 'fact_orders', CAST(key AS VARCHAR), 'stored', CAST(row_count AS BIGINT)
FROM kc WHERE key IN (SELECT row_id FROM fact_orders)
UNION ALL
SELECT 'dim_customers', customer_id, 'stored', CAST(count(*) AS BIGINT)
FROM sales_export WHERE customer_id IN (SELECT customer_id FROM dim_customers)
GROUP BY customer_id
UNION ALL
SELECT 'dim_products', product_id, 'stored', CAST(count(*) AS BIGINT)
FROM sales_export WHERE product_id IN (SELECT product_id FROM dim_products)
GROUP BY product_id
