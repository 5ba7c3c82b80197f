WITH monthly AS (
    SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales) AS sales
    FROM fact_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM monthly GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(*) AS active_customers,
       CAST(round(CAST(count(*) * 100 AS DECIMAL(18,6)) / cohort_size, 2) AS DECIMAL(20,2)) AS retention_pct,
       CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales
FROM monthly JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
