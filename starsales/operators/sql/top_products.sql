-- The ten stored products with the highest total sales; NULL totals rank first.
WITH g AS (
    SELECT f.product_id, COUNT(*) AS c, SUM(f.sales) AS s, SUM(f.profit) AS pr
    FROM fact_orders f JOIN dim_products p ON f.product_id = p.product_id
    GROUP BY f.product_id
)
SELECT g.product_id, p.category, p.sub_category, p.product_name,
       CAST(g.c AS BIGINT) AS line_count,
       CAST(g.s AS DECIMAL(20,2)) AS total_sales,
       CAST(g.pr AS DECIMAL(20,2)) AS total_profit
FROM g JOIN dim_products p ON g.product_id = p.product_id
ORDER BY g.s DESC NULLS FIRST, g.product_id
LIMIT 10
