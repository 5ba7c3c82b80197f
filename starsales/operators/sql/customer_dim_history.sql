-- Customer attribute versions: stored row first, then each change in delivery order.
WITH ev AS (
    SELECT customer_id, customer_name, segment, country, city, state, postal_code, region,
           CAST(NULL AS TIMESTAMPTZ) AS ts, 0 AS k, CAST(NULL AS VARCHAR) AS sf, CAST(NULL AS BIGINT) AS ln
    FROM dim_customers
    UNION ALL
    SELECT customer_id, customer_name, segment, country, city, state, postal_code, region,
           exported_at, 1, source_file, line_no
    FROM sales_export WHERE customer_id IS NOT NULL
), l AS (
    SELECT *,
           row(customer_name, segment, country, city, state, postal_code, region) AS a,
           LAG(row(customer_name, segment, country, city, state, postal_code, region))
               OVER (PARTITION BY customer_id ORDER BY k, ts, sf, ln) AS p
    FROM ev
), s AS (
    SELECT * FROM l WHERE p IS NULL OR a IS DISTINCT FROM p
)
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY k, ts, sf, ln) AS INTEGER) AS version,
       customer_name, segment, country, city, state, postal_code, region,
       ts AS valid_from,
       LEAD(ts) OVER (PARTITION BY customer_id ORDER BY k, ts, sf, ln) AS valid_to,
       row_number() OVER (PARTITION BY customer_id ORDER BY k DESC, ts DESC, sf DESC, ln DESC) = 1 AS is_current
FROM s
