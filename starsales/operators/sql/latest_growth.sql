-- The latest dated month and its growth rates, rounded half to even.
WITH m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           CAST(SUM(sales) AS DOUBLE) AS x
    FROM fact_orders GROUP BY 1
), l AS (
    SELECT order_month, x,
           LAG(x, 1) OVER (ORDER BY order_month NULLS LAST) AS x1,
           LAG(x, 12) OVER (ORDER BY order_month NULLS LAST) AS x12
    FROM m
), g AS (
    SELECT order_month,
           CASE WHEN x1 <> 0 THEN (x / x1 - 1) * 100 END AS mom,
           CASE WHEN x12 <> 0 THEN (x / x12 - 1) * 100 END AS yoy
    FROM l WHERE order_month IS NOT NULL
)
SELECT strftime(max(order_month), '%Y-%m') AS latest_month,
       round_even(arg_max(mom, order_month), 2) AS latest_mom_growth_pct,
       round_even(arg_max(yoy, order_month), 2) AS latest_yoy_growth_pct
FROM g
