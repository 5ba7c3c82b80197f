-- Row counts of a quarantining load: bad or id-less lines and superseded versions set aside.
WITH lines AS (
    SELECT DISTINCT ON (source_file, line_no) *,
           (coalesce(length(order_id) > 20, false)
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
        OR (profit IS NOT NULL AND (CASE WHEN regexp_full_match(profit, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(profit AS DECIMAL(10,2)) END) IS NULL)) OR (CASE WHEN regexp_full_match(row_id, '[0-9]+') THEN TRY_CAST(row_id AS BIGINT) END) IS NULL AS quarantined
    FROM sales_export
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(row_id, '[0-9]+') THEN TRY_CAST(row_id AS BIGINT) END
                                 ORDER BY exported_at DESC, source_file DESC, line_no DESC) AS rn
    FROM lines WHERE NOT quarantined
), kept AS (
    SELECT * FROM ranked WHERE rn = 1
)
SELECT 'dim_customers' AS table_name, CAST(count(DISTINCT customer_id) AS BIGINT) AS row_count FROM kept
UNION ALL SELECT 'dim_products', CAST(count(DISTINCT product_id) AS BIGINT) FROM kept
UNION ALL SELECT 'fact_orders', CAST(count(*) AS BIGINT) FROM kept
UNION ALL SELECT 'quarantine',
       CAST((SELECT count(*) FROM lines WHERE quarantined) + (SELECT count(*) FROM ranked WHERE rn > 1) AS BIGINT)
