-- Buyers, exact totals and sales per buyer for each customer segment.
WITH g AS (
    SELECT c.segment, COUNT(DISTINCT f.customer_id) AS cc, SUM(f.sales) AS s, SUM(f.profit) AS pr
    FROM fact_orders f JOIN dim_customers c ON f.customer_id = c.customer_id
    GROUP BY c.segment
), u AS (
    SELECT *, CAST(s * 100 AS HUGEINT) AS n, NULLIF(CAST(cc AS HUGEINT), 0) AS d FROM g
)
SELECT segment,
       CAST(cc AS BIGINT) AS customer_count,
       CAST(s AS DECIMAL(20,2)) AS total_sales,
       CAST(pr AS DECIMAL(20,2)) AS total_profit,
       CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(20,2)) AS avg_sales_per_customer
FROM u
ORDER BY total_sales DESC NULLS FIRST
