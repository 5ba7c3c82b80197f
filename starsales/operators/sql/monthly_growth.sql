-- Unrounded growth of monthly sales against one and twelve rows earlier.
WITH m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           CAST(SUM(sales) AS DECIMAL(20,2)) AS total_sales,
           CAST(SUM(profit) AS DECIMAL(20,2)) AS total_profit
    FROM fact_orders GROUP BY 1
), l AS (
    SELECT *, CAST(total_sales AS DOUBLE) AS x,
           LAG(CAST(total_sales AS DOUBLE), 1) OVER (ORDER BY order_month NULLS LAST) AS x1,
           LAG(CAST(total_sales AS DOUBLE), 12) OVER (ORDER BY order_month NULLS LAST) AS x12
    FROM m
)
SELECT order_month, total_sales, total_profit,
       CASE WHEN x1 <> 0 THEN (x / x1 - 1) * 100 END AS mom_growth_pct,
       CASE WHEN x12 <> 0 THEN (x / x12 - 1) * 100 END AS yoy_growth_pct
FROM l
ORDER BY order_month NULLS LAST
