-- The ten worst loss-making lines among the flagged profit outliers.
WITH z AS (
    SELECT row_id, order_id, order_date, sales, discount, profit,
           (CAST(profit AS DOUBLE) - avg(CAST(profit AS DOUBLE)) OVER ())
             / NULLIF(stddev_samp(CAST(profit AS DOUBLE)) OVER (), 0) AS profit_zscore
    FROM fact_orders
), f AS (
    SELECT *, coalesce(abs(profit_zscore) > 2, false) AS profit_is_outlier FROM z
)
SELECT * FROM f WHERE profit_is_outlier AND profit < 0
ORDER BY profit, row_id
LIMIT 10
