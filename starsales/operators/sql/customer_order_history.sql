-- Orders, lines, exact totals and first and last order dates per customer id.
SELECT customer_id,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST(SUM(sales) AS DECIMAL(20,2)) AS total_sales,
       CAST(SUM(profit) AS DECIMAL(20,2)) AS total_profit,
       MIN(order_date) AS first_order_date,
       MAX(order_date) AS last_order_date
FROM fact_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
