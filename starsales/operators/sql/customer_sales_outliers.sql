-- Per-customer line count and sales, z-scored against all customers' totals.
WITH c AS (
    SELECT customer_id, CAST(count(*) AS BIGINT) AS line_count,
           CAST(SUM(sales) AS DECIMAL(20,2)) AS total_sales
    FROM fact_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
), z AS (
    SELECT *, (CAST(total_sales AS DOUBLE) - avg(CAST(total_sales AS DOUBLE)) OVER ())
                / NULLIF(stddev_samp(CAST(total_sales AS DOUBLE)) OVER (), 0) AS total_sales_zscore
    FROM c
)
SELECT *, coalesce(abs(total_sales_zscore) > 2, false) AS total_sales_is_outlier FROM z
