-- Monthly trend of the fact after merging the qualifying export lines.
WITH q AS (
    SELECT DISTINCT ON (source_file, line_no) *
    FROM sales_export
    WHERE NOT (coalesce(length(order_id) > 20, false)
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
        OR (profit IS NOT NULL AND (CASE WHEN regexp_full_match(profit, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(profit AS DECIMAL(10,2)) END) IS NULL))
), c AS (
    SELECT CASE WHEN regexp_full_match(row_id, '[0-9]+') THEN TRY_CAST(row_id AS BIGINT) END AS row_id,
           order_id,
           CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END AS order_date,
           CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(ship_date, '%m/%d/%Y') AS DATE) END AS ship_date,
           ship_mode,
           customer_id,
           product_id,
           CASE WHEN regexp_full_match(sales, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(sales AS DECIMAL(10,2)) END AS sales,
           CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
           CASE WHEN regexp_full_match(discount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(discount AS DECIMAL(4,2)) END AS discount,
           CASE WHEN regexp_full_match(profit, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(profit AS DECIMAL(10,2)) END AS profit,
           source_file, line_no, exported_at
    FROM q
), l AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY row_id
                                     ORDER BY exported_at DESC, source_file DESC, line_no DESC) AS rn
        FROM c WHERE row_id IS NOT NULL)
    WHERE rn = 1
), merged AS (
    SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id, sales, quantity, discount, profit FROM fact_orders WHERE row_id NOT IN (SELECT row_id FROM l)
    UNION ALL
    SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id, sales, quantity, discount, profit FROM l
), g AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           COUNT(DISTINCT order_id) AS order_count, SUM(sales) AS s, SUM(profit) AS p
    FROM merged GROUP BY 1
), u AS (
    SELECT *, CAST(p * 100 AS HUGEINT) AS n, NULLIF(CAST(s * 100 AS HUGEINT), 0) AS d FROM g
)
SELECT order_month, CAST(order_count AS BIGINT) AS order_count,
       CAST(s AS DECIMAL(20,2)) AS total_sales, CAST(p AS DECIMAL(20,2)) AS total_profit,
       CAST(CAST(sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(20,2)) AS profit_margin_pct
FROM u
