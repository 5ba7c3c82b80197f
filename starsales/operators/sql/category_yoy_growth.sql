-- Yearly sales per product category with growth against the previous year present.
WITH y AS (
    SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS order_year, SUM(f.sales) AS s
    FROM fact_orders f JOIN dim_products p ON f.product_id = p.product_id
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2
), l AS (
    SELECT *, LAG(s) OVER (PARTITION BY category ORDER BY order_year) AS prev FROM y
), u AS (
    SELECT *, CAST((s - prev) * 100 AS HUGEINT) AS n, NULLIF(CAST(prev * 100 AS HUGEINT), 0) AS d FROM l
)
SELECT category, order_year,
       CAST(s AS DECIMAL(20,2)) AS total_sales,
       CAST(prev AS DECIMAL(20,2)) AS prev_year_sales,
       CAST(CAST(sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(20,2)) AS yoy_growth_pct
FROM u
