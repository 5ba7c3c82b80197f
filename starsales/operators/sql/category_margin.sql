-- Lines, exact totals and margin per product category of joined lines.
WITH g AS (
    SELECT p.category, COUNT(*) AS c, SUM(f.sales) AS s, SUM(f.profit) AS pr
    FROM fact_orders f JOIN dim_products p ON f.product_id = p.product_id
    GROUP BY p.category
), u AS (
    SELECT *, CAST(pr * 100 AS HUGEINT) AS n, NULLIF(CAST(s * 100 AS HUGEINT), 0) AS d FROM g
)
SELECT category,
       CAST(c AS BIGINT) AS order_line_count,
       CAST(s AS DECIMAL(20,2)) AS total_sales,
       CAST(pr AS DECIMAL(20,2)) AS total_profit,
       CAST(CAST(sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(20,2)) AS profit_margin_pct
FROM u
ORDER BY profit_margin_pct DESC NULLS FIRST, category
