-- Outcome of an all-or-nothing load: rejected when any row fails, else rows per table.
WITH k AS (
    SELECT CASE WHEN regexp_full_match(row_id, '[0-9]+') THEN TRY_CAST(row_id AS BIGINT) END AS key, (coalesce(length(order_id) > 20, false)
        OR coalesce(length(ship_mode) > 30, false)
        OR coalesce(length(customer_id) > 20, false)
        OR coalesce(length(customer_name) > 100, false)
        OR coalesce(length(segment) > 50, false)
        OR coalesce(length(country) > 50, false)
        OR coalesce(length(city) > 50, false)
        OR coalesce(length(state) > 50, false)
        OR coalesce(length(postal_code) > 10, false)
        OR coalesce(length(region) > 20, false)
        OR coalesce(length(product_id) > 20, false)
        OR coalesce(length(category) > 50, false)
        OR coalesce(length(sub_category) > 50, false)
        OR coalesce(length(product_name) > 255, false)
        OR (row_id IS NOT NULL AND (CASE WHEN regexp_full_match(row_id, '[0-9]+') THEN TRY_CAST(row_id AS BIGINT) END) IS NULL)
        OR (order_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END) IS NULL)
        OR (ship_date IS NOT NULL AND (CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(ship_date, '%m/%d/%Y') AS DATE) END) IS NULL)
        OR (sales IS NOT NULL AND (CASE WHEN regexp_full_match(sales, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(sales AS DECIMAL(10,2)) END) IS NULL)
        OR (quantity IS NOT NULL AND (CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END) IS NULL)
        OR (discount IS NOT NULL AND (CASE WHEN regexp_full_match(discount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(discount AS DECIMAL(4,2)) END) IS NULL)
        OR (profit IS NOT NULL AND (CASE WHEN regexp_full_match(profit, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(profit AS DECIMAL(10,2)) END) IS NULL)) AS bad, customer_id, product_id FROM sales_export
), verdict AS (
    SELECT (SELECT count(*) FROM k WHERE bad OR key IS NULL) > 0
           OR (SELECT count(*) FROM (SELECT key FROM k WHERE key IS NOT NULL GROUP BY key HAVING count(*) > 1)) > 0
           AS rejected
), counts AS (
    SELECT 'dim_customers' AS table_name, count(DISTINCT customer_id) AS n FROM k
    UNION ALL SELECT 'dim_products', count(DISTINCT product_id) FROM k
    UNION ALL SELECT 'fact_orders', count(*) FROM k
)
SELECT table_name,
       CASE WHEN rejected THEN 'rejected' ELSE 'loaded' END AS status,
       CAST(CASE WHEN rejected THEN 0 ELSE n END AS BIGINT) AS row_count
FROM counts, verdict
