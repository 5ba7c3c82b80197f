-- Months flagged as sales and profit outliers, as yyyy-MM text in calendar order.
WITH m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           CAST(SUM(sales) AS DOUBLE) AS s, CAST(SUM(profit) AS DOUBLE) AS p
    FROM fact_orders GROUP BY 1
), z AS (
    SELECT order_month,
           coalesce(abs((s - avg(s) OVER ()) / NULLIF(stddev_samp(s) OVER (), 0)) > 2, false) AS fs,
           coalesce(abs((p - avg(p) OVER ()) / NULLIF(stddev_samp(p) OVER (), 0)) > 2, false) AS fp
    FROM m
)
SELECT coalesce(list(strftime(order_month, '%Y-%m') ORDER BY order_month)
                  FILTER (WHERE fs AND order_month IS NOT NULL), []) AS outlier_months_sales,
       coalesce(list(strftime(order_month, '%Y-%m') ORDER BY order_month)
                  FILTER (WHERE fp AND order_month IS NOT NULL), []) AS outlier_months_profit
FROM z
