-- Every stored line with its customer and product attributes; unknown ids give NULLs.
SELECT f.row_id, f.order_id, f.order_date, f.ship_date, f.ship_mode, f.customer_id, f.product_id,
       f.sales, f.quantity, f.discount, f.profit,
       c.customer_name, c.segment, c.country, c.city, c.state, c.postal_code, c.region,
       p.category, p.sub_category, p.product_name
FROM fact_orders f
LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
LEFT JOIN dim_products p ON f.product_id = p.product_id
