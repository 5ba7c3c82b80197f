-- Exact sales and profit per calendar month of order_date.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(SUM(sales) AS DECIMAL(20,2)) AS total_sales,
       CAST(SUM(profit) AS DECIMAL(20,2)) AS total_profit
FROM fact_orders
GROUP BY 1
ORDER BY 1 NULLS LAST
