-- The ten stored customers with the highest total sales; NULL totals rank first.
WITH g AS (
    SELECT f.customer_id, SUM(f.sales) AS s, SUM(f.profit) AS pr
    FROM fact_orders f JOIN dim_customers c ON f.customer_id = c.customer_id
    GROUP BY f.customer_id
)
SELECT g.customer_id, c.customer_name, c.segment,
       CAST(g.s AS DECIMAL(20,2)) AS total_sales,
       CAST(g.pr AS DECIMAL(20,2)) AS total_profit
FROM g JOIN dim_customers c ON g.customer_id = c.customer_id
ORDER BY g.s DESC NULLS FIRST, g.customer_id
LIMIT 10
