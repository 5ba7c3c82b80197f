-- Mean (one place) and longest days to ship per stored customer region and ship mode.
WITH g AS (
    SELECT c.region, f.ship_mode, COUNT(*) AS lc,
           SUM(datediff('day', f.order_date, f.ship_date)) AS days,
           COUNT(datediff('day', f.order_date, f.ship_date)) AS dated,
           MAX(datediff('day', f.order_date, f.ship_date)) AS mx
    FROM fact_orders f JOIN dim_customers c ON f.customer_id = c.customer_id
    GROUP BY 1, 2
), u AS (
    SELECT *, CAST(days AS HUGEINT) AS n, NULLIF(CAST(dated AS HUGEINT), 0) AS d FROM g
)
SELECT region, ship_mode, CAST(lc AS BIGINT) AS line_count,
       CAST(CAST(sign(n) * sign(d) * ((20 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.1
            AS DECIMAL(20,1)) AS avg_ship_days,
       CAST(mx AS INTEGER) AS max_ship_days
FROM u
