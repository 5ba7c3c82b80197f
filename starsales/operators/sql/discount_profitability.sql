-- Lines, exact totals and mean profit per line in five discount bands.
WITH b AS (
    SELECT CASE WHEN discount = 0 THEN '0%'
                WHEN discount <= 0.10 THEN '0-10%'
                WHEN discount <= 0.20 THEN '10-20%'
                WHEN discount <= 0.30 THEN '20-30%'
                ELSE '30%+' END AS discount_bucket,
           sales, profit
    FROM fact_orders
), g AS (
    SELECT discount_bucket, COUNT(*) AS c, SUM(sales) AS s, SUM(profit) AS pr, COUNT(profit) AS pc
    FROM b GROUP BY discount_bucket
), u AS (
    SELECT *, CAST(pr * 100 AS HUGEINT) AS n, NULLIF(CAST(pc AS HUGEINT), 0) AS d FROM g
)
SELECT discount_bucket,
       CAST(c AS BIGINT) AS order_line_count,
       CAST(s AS DECIMAL(20,2)) AS total_sales,
       CAST(pr AS DECIMAL(20,2)) AS total_profit,
       CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(20,2)) AS avg_profit_per_line
FROM u
ORDER BY discount_bucket
