-- Per delivered file: rows, distinct lines, repeats, bad and late lines, delivery times.
WITH r AS (
    SELECT source_file, line_no, exported_at,
        (coalesce(length(order_id) > 20, false)
        OR coalesce(length(ship_mode) > 30, false)
        OR coalesce(length(customer_id) > 20, false)
        OR coalesce(length(customer_name) > 100, false)
        OR coalesce(length(segment) > 50, false)
        OR coalesce(length(country) > 50, false)
        OR coalesce(length(city) > 50, false)
        OR coalesce(length(state) > 50, false)
        OR coalesce(length(postal_code) > 10, false)
        OR coalesce(length(region) > 20, false)
        OR coalesce(length(product_id) > 20, false)
        OR coalesce(length(category) > 50, false)
        OR coalesce(length(sub_category) > 50, false)
        OR coalesce(length(product_name) > 255, false)
        OR (row_id IS NOT NULL AND (CASE WHEN regexp_full_match(row_id, '[0-9]+') THEN TRY_CAST(row_id AS BIGINT) END) IS NULL)
        OR (order_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END) IS NULL)
        OR (ship_date IS NOT NULL AND (CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(ship_date, '%m/%d/%Y') AS DATE) END) IS NULL)
        OR (sales IS NOT NULL AND (CASE WHEN regexp_full_match(sales, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(sales AS DECIMAL(10,2)) END) IS NULL)
        OR (quantity IS NOT NULL AND (CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END) IS NULL)
        OR (discount IS NOT NULL AND (CASE WHEN regexp_full_match(discount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(discount AS DECIMAL(4,2)) END) IS NULL)
        OR (profit IS NOT NULL AND (CASE WHEN regexp_full_match(profit, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(profit AS DECIMAL(10,2)) END) IS NULL)) AS bad,
        coalesce(datediff('day', CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END, CAST(exported_at AS DATE)) > 30, false) AS late
    FROM sales_export
), l AS (
    SELECT source_file, line_no, count(*) AS copies, bool_or(bad) AS bad, bool_or(late) AS late,
           min(exported_at) AS first_at, max(exported_at) AS last_at
    FROM r GROUP BY source_file, line_no
)
SELECT source_file,
       CAST(sum(copies) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS distinct_lines,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS bad_lines,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_lines,
       min(first_at) AS first_exported_at,
       max(last_at) AS last_exported_at
FROM l GROUP BY source_file
