-- Monthly totals with z-scores of sales and profit against all month rows.
WITH m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           CAST(SUM(sales) AS DECIMAL(20,2)) AS total_sales,
           CAST(SUM(profit) AS DECIMAL(20,2)) AS total_profit
    FROM fact_orders GROUP BY 1
), z AS (
    SELECT *,
           (CAST(total_sales AS DOUBLE) - avg(CAST(total_sales AS DOUBLE)) OVER ())
             / NULLIF(stddev_samp(CAST(total_sales AS DOUBLE)) OVER (), 0) AS total_sales_zscore,
           (CAST(total_profit AS DOUBLE) - avg(CAST(total_profit AS DOUBLE)) OVER ())
             / NULLIF(stddev_samp(CAST(total_profit AS DOUBLE)) OVER (), 0) AS total_profit_zscore
    FROM m
)
SELECT order_month, total_sales, total_profit,
       total_sales_zscore, coalesce(abs(total_sales_zscore) > 2, false) AS total_sales_is_outlier,
       total_profit_zscore, coalesce(abs(total_profit_zscore) > 2, false) AS total_profit_is_outlier
FROM z
ORDER BY order_month NULLS LAST
