-- Distinct orders, exact totals and margin per calendar month of order_date.
WITH g AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           COUNT(DISTINCT order_id) AS order_count,
           SUM(sales) AS s, SUM(profit) AS p
    FROM fact_orders
    GROUP BY 1
), u AS (
    SELECT *, CAST(p * 100 AS HUGEINT) AS n, NULLIF(CAST(s * 100 AS HUGEINT), 0) AS d FROM g
)
SELECT order_month,
       CAST(order_count AS BIGINT) AS order_count,
       CAST(s AS DECIMAL(20,2)) AS total_sales,
       CAST(p AS DECIMAL(20,2)) AS total_profit,
       CAST(CAST(sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(20,2)) AS profit_margin_pct
FROM u
ORDER BY order_month NULLS LAST
