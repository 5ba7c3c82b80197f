-- Lines, units, exact totals and margin for every stored product with lines.
WITH g AS (
    SELECT f.product_id, p.category, p.sub_category, COUNT(*) AS c, SUM(f.quantity) AS units,
           SUM(f.sales) AS s, SUM(f.profit) AS pr
    FROM fact_orders f JOIN dim_products p ON f.product_id = p.product_id
    GROUP BY 1, 2, 3
), u AS (
    SELECT *, CAST(pr * 100 AS HUGEINT) AS n, NULLIF(CAST(s * 100 AS HUGEINT), 0) AS d FROM g
)
SELECT product_id, category, sub_category, CAST(c AS BIGINT) AS line_count,
       CAST(units AS BIGINT) AS units,
       CAST(s AS DECIMAL(20,2)) AS total_sales, CAST(pr AS DECIMAL(20,2)) AS total_profit,
       CAST(CAST(sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(20,2)) AS profit_margin_pct
FROM u
