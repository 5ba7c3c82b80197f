-- All eight groupings of the lines with a stored customer and product.
WITH l AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, region, category,
           order_id, f.customer_id, sales, profit
    FROM fact_orders f JOIN dim_customers c ON f.customer_id = c.customer_id
                       JOIN dim_products p ON f.product_id = p.product_id
), g AS (
    SELECT GROUPING(order_month) = 0 AS by_month, GROUPING(region) = 0 AS by_region,
           GROUPING(category) = 0 AS by_category, order_month, region, category,
           COUNT(DISTINCT order_id) AS order_count, COUNT(DISTINCT customer_id) AS customer_count,
           CAST(SUM(sales) AS DECIMAL(20,2)) AS total_sales, CAST(SUM(profit) AS DECIMAL(20,2)) AS total_profit
    FROM l GROUP BY CUBE (order_month, region, category)
), u AS (
    SELECT *, CAST(total_profit * 100 AS HUGEINT) AS n, NULLIF(CAST(total_sales * 100 AS HUGEINT), 0) AS d FROM g
)
SELECT * EXCLUDE (n, d),
       CAST(CAST(sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(20,2)) AS profit_margin_pct
FROM u
