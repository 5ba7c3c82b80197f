-- Exact totals per calendar year and product category of joined lines.
SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.category,
       CAST(SUM(f.sales) AS DECIMAL(20,2)) AS total_sales,
       CAST(SUM(f.profit) AS DECIMAL(20,2)) AS total_profit
FROM fact_orders f JOIN dim_products p ON f.product_id = p.product_id
GROUP BY 1, 2
ORDER BY 1, 2
