-- One product row per id with the attributes of its first line in delivery order.
SELECT product_id, category, sub_category, product_name
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
                                 ORDER BY exported_at, source_file, line_no) AS rn
    FROM sales_export WHERE product_id IS NOT NULL)
WHERE rn = 1
