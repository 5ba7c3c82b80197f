-- Every line's profit z-score against all lines.
WITH z AS (
    SELECT row_id, order_id, order_date, sales, discount, profit,
           (CAST(profit AS DOUBLE) - avg(CAST(profit AS DOUBLE)) OVER ())
             / NULLIF(stddev_samp(CAST(profit AS DOUBLE)) OVER (), 0) AS profit_zscore
    FROM fact_orders
)
SELECT *, coalesce(abs(profit_zscore) > 2, false) AS profit_is_outlier FROM z
