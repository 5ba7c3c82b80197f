-- Stored lines whose customer or product id names no stored dimension row.
SELECT row_id, 'customer_id' AS column_name, customer_id AS value
FROM fact_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers)
UNION ALL
SELECT row_id, 'product_id', product_id
FROM fact_orders
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products)
