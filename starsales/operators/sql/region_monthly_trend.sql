-- Distinct orders, exact totals and margin per stored customer region and month.
WITH g AS (
    SELECT c.region, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
           COUNT(DISTINCT f.order_id) AS oc, SUM(f.sales) AS s, SUM(f.profit) AS pr
    FROM fact_orders f JOIN dim_customers c ON f.customer_id = c.customer_id
    GROUP BY 1, 2
), u AS (
    SELECT *, CAST(pr * 100 AS HUGEINT) AS n, NULLIF(CAST(s * 100 AS HUGEINT), 0) AS d FROM g
)
SELECT region, order_month, CAST(oc AS BIGINT) AS order_count,
       CAST(s AS DECIMAL(20,2)) AS total_sales, CAST(pr AS DECIMAL(20,2)) AS total_profit,
       CAST(CAST(sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(20,2)) AS profit_margin_pct
FROM u
