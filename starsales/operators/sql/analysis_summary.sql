-- The one-record summary: months, outlier months, latest growth and worst flagged losses.
WITH m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           CAST(SUM(sales) AS DOUBLE) AS s, CAST(SUM(profit) AS DOUBLE) AS p
    FROM fact_orders GROUP BY 1
), z AS (
    SELECT order_month, s,
           coalesce(abs((s - avg(s) OVER ()) / NULLIF(stddev_samp(s) OVER (), 0)) > 2, false) AS fs,
           coalesce(abs((p - avg(p) OVER ()) / NULLIF(stddev_samp(p) OVER (), 0)) > 2, false) AS fp,
           LAG(s, 1) OVER (ORDER BY order_month NULLS LAST) AS s1,
           LAG(s, 12) OVER (ORDER BY order_month NULLS LAST) AS s12
    FROM m
), lines AS (
    SELECT row_id, order_id, profit,
           coalesce(abs((CAST(profit AS DOUBLE) - avg(CAST(profit AS DOUBLE)) OVER ())
                        / NULLIF(stddev_samp(CAST(profit AS DOUBLE)) OVER (), 0)) > 2, false) AS flag
    FROM fact_orders
), worst AS (
    SELECT order_id, profit, row_id FROM lines WHERE flag AND profit < 0
    ORDER BY profit, row_id LIMIT 10
)
SELECT CAST(count(*) AS BIGINT) AS total_months,
       coalesce(list(strftime(order_month, '%Y-%m') ORDER BY order_month)
                  FILTER (WHERE fs AND order_month IS NOT NULL), []) AS outlier_months_sales,
       coalesce(list(strftime(order_month, '%Y-%m') ORDER BY order_month)
                  FILTER (WHERE fp AND order_month IS NOT NULL), []) AS outlier_months_profit,
       strftime(max(order_month), '%Y-%m') AS latest_month,
       round_even(arg_max(CASE WHEN s1 <> 0 THEN (s / s1 - 1) * 100 END, order_month), 2)
         AS latest_mom_growth_pct,
       round_even(arg_max(CASE WHEN s12 <> 0 THEN (s / s12 - 1) * 100 END, order_month), 2)
         AS latest_yoy_growth_pct,
       (SELECT coalesce(list({'order_id': order_id, 'profit': profit} ORDER BY profit, row_id), [])
        FROM worst) AS top_10_worst_orders
FROM z
