-- Monthly sales per stored customer region, z-scored within each region.
WITH r AS (
    SELECT c.region, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
           CAST(SUM(f.sales) AS DECIMAL(20,2)) AS total_sales
    FROM fact_orders f JOIN dim_customers c ON f.customer_id = c.customer_id
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2
), z AS (
    SELECT *, (CAST(total_sales AS DOUBLE) - avg(CAST(total_sales AS DOUBLE)) OVER (PARTITION BY region))
                / NULLIF(stddev_samp(CAST(total_sales AS DOUBLE)) OVER (PARTITION BY region), 0)
                AS total_sales_zscore
    FROM r
)
SELECT *, coalesce(abs(total_sales_zscore) > 2, false) AS total_sales_is_outlier FROM z
