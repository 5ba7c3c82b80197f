-- Month-over-month sales growth against the previous month present.
WITH m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, SUM(sales) AS s
    FROM fact_orders
    GROUP BY 1
), l AS (
    SELECT order_month, s, LAG(s) OVER (ORDER BY order_month ASC NULLS LAST) AS prev FROM m
), u AS (
    SELECT *, CAST((s - prev) * 100 AS HUGEINT) AS n, NULLIF(CAST(prev * 100 AS HUGEINT), 0) AS d FROM l
)
SELECT order_month,
       CAST(s AS DECIMAL(20,2)) AS total_sales,
       CAST(prev AS DECIMAL(20,2)) AS prev_month_sales,
       CAST(CAST(sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(20,2)) AS mom_growth_pct
FROM u
ORDER BY order_month NULLS LAST
