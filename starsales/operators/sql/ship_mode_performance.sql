-- Lines, mean days from order to shipment (one place) and exact totals per ship mode.
WITH g AS (
    SELECT ship_mode, COUNT(*) AS c,
           SUM(datediff('day', order_date, ship_date)) AS days,
           COUNT(datediff('day', order_date, ship_date)) AS dated,
           SUM(sales) AS s, SUM(profit) AS pr
    FROM fact_orders GROUP BY ship_mode
), u AS (
    SELECT *, CAST(days AS HUGEINT) AS n, NULLIF(CAST(dated AS HUGEINT), 0) AS d FROM g
)
SELECT ship_mode,
       CAST(c AS BIGINT) AS order_line_count,
       CAST(CAST(sign(n) * sign(d) * ((20 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.1
            AS DECIMAL(20,1)) AS avg_ship_days,
       CAST(s AS DECIMAL(20,2)) AS total_sales,
       CAST(pr AS DECIMAL(20,2)) AS total_profit
FROM u
ORDER BY order_line_count DESC
