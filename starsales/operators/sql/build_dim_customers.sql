-- One customer row per id with the attributes of its first line in delivery order.
SELECT customer_id, customer_name, segment, country, city, state, postal_code, region
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY exported_at, source_file, line_no) AS rn
    FROM sales_export WHERE customer_id IS NOT NULL)
WHERE rn = 1
