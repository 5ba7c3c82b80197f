-- Orders whose lines together lose money.
SELECT order_id, MIN(order_date) AS order_date, CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST(SUM(sales) AS DECIMAL(20,2)) AS total_sales,
       CAST(SUM(profit) AS DECIMAL(20,2)) AS total_profit
FROM fact_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING SUM(profit) < 0
