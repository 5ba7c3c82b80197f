-- Customers whose export lines disagree on an attribute; NULL counts as one value.
WITH u AS (
    SELECT customer_id, 'customer_name' AS attribute, customer_name AS value FROM sales_export
    UNION ALL SELECT customer_id, 'segment', segment FROM sales_export
    UNION ALL SELECT customer_id, 'country', country FROM sales_export
    UNION ALL SELECT customer_id, 'city', city FROM sales_export
    UNION ALL SELECT customer_id, 'state', state FROM sales_export
    UNION ALL SELECT customer_id, 'postal_code', postal_code FROM sales_export
    UNION ALL SELECT customer_id, 'region', region FROM sales_export
)
SELECT customer_id, attribute,
       CAST(count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS value_count
FROM u WHERE customer_id IS NOT NULL
GROUP BY customer_id, attribute
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1
