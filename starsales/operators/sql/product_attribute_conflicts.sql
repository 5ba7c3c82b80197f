-- Products whose export lines disagree on an attribute; NULL counts as one value.
WITH u AS (
    SELECT product_id, 'category' AS attribute, category AS value FROM sales_export
    UNION ALL SELECT product_id, 'sub_category', sub_category FROM sales_export
    UNION ALL SELECT product_id, 'product_name', product_name FROM sales_export
)
SELECT product_id, attribute,
       CAST(count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS value_count
FROM u WHERE product_id IS NOT NULL
GROUP BY product_id, attribute
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1
