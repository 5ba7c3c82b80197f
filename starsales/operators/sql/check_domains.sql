-- Export values the star's types and length limits cannot hold, once per file line and column.
SELECT DISTINCT * FROM (
SELECT source_file, line_no, row_id, 'order_id' AS column_name, 'too_long' AS problem, order_id AS value
FROM sales_export WHERE length(order_id) > 20
UNION ALL
SELECT source_file, line_no, row_id, 'ship_mode' AS column_name, 'too_long' AS problem, ship_mode AS value
FROM sales_export WHERE length(ship_mode) > 30
UNION ALL
SELECT source_file, line_no, row_id, 'customer_id' AS column_name, 'too_long' AS problem, customer_id AS value
FROM sales_export WHERE length(customer_id) > 20
UNION ALL
SELECT source_file, line_no, row_id, 'customer_name' AS column_name, 'too_long' AS problem, customer_name AS value
FROM sales_export WHERE length(customer_name) > 100
UNION ALL
SELECT source_file, line_no, row_id, 'segment' AS column_name, 'too_long' AS problem, segment AS value
FROM sales_export WHERE length(segment) > 50
UNION ALL
SELECT source_file, line_no, row_id, 'country' AS column_name, 'too_long' AS problem, country AS value
FROM sales_export WHERE length(country) > 50
UNION ALL
SELECT source_file, line_no, row_id, 'city' AS column_name, 'too_long' AS problem, city AS value
FROM sales_export WHERE length(city) > 50
UNION ALL
SELECT source_file, line_no, row_id, 'state' AS column_name, 'too_long' AS problem, state AS value
FROM sales_export WHERE length(state) > 50
UNION ALL
SELECT source_file, line_no, row_id, 'postal_code' AS column_name, 'too_long' AS problem, postal_code AS value
FROM sales_export WHERE length(postal_code) > 10
UNION ALL
SELECT source_file, line_no, row_id, 'region' AS column_name, 'too_long' AS problem, region AS value
FROM sales_export WHERE length(region) > 20
UNION ALL
SELECT source_file, line_no, row_id, 'product_id' AS column_name, 'too_long' AS problem, product_id AS value
FROM sales_export WHERE length(product_id) > 20
UNION ALL
SELECT source_file, line_no, row_id, 'category' AS column_name, 'too_long' AS problem, category AS value
FROM sales_export WHERE length(category) > 50
UNION ALL
SELECT source_file, line_no, row_id, 'sub_category' AS column_name, 'too_long' AS problem, sub_category AS value
FROM sales_export WHERE length(sub_category) > 50
UNION ALL
SELECT source_file, line_no, row_id, 'product_name' AS column_name, 'too_long' AS problem, product_name AS value
FROM sales_export WHERE length(product_name) > 255
UNION ALL
SELECT source_file, line_no, row_id, 'row_id' AS column_name, 'invalid' AS problem, row_id AS value
FROM sales_export WHERE row_id IS NOT NULL AND (CASE WHEN regexp_full_match(row_id, '[0-9]+') THEN TRY_CAST(row_id AS BIGINT) END) IS NULL
UNION ALL
SELECT source_file, line_no, row_id, 'order_date' AS column_name, 'invalid' AS problem, order_date AS value
FROM sales_export WHERE order_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END) IS NULL
UNION ALL
SELECT source_file, line_no, row_id, 'ship_date' AS column_name, 'invalid' AS problem, ship_date AS value
FROM sales_export WHERE ship_date IS NOT NULL AND (CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(ship_date, '%m/%d/%Y') AS DATE) END) IS NULL
UNION ALL
SELECT source_file, line_no, row_id, 'sales' AS column_name, 'invalid' AS problem, sales AS value
FROM sales_export WHERE sales IS NOT NULL AND (CASE WHEN regexp_full_match(sales, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(sales AS DECIMAL(10,2)) END) IS NULL
UNION ALL
SELECT source_file, line_no, row_id, 'quantity' AS column_name, 'invalid' AS problem, quantity AS value
FROM sales_export WHERE quantity IS NOT NULL AND (CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END) IS NULL
UNION ALL
SELECT source_file, line_no, row_id, 'discount' AS column_name, 'invalid' AS problem, discount AS value
FROM sales_export WHERE discount IS NOT NULL AND (CASE WHEN regexp_full_match(discount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(discount AS DECIMAL(4,2)) END) IS NULL
UNION ALL
SELECT source_file, line_no, row_id, 'profit' AS column_name, 'invalid' AS problem, profit AS value
FROM sales_export WHERE profit IS NOT NULL AND (CASE WHEN regexp_full_match(profit, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(profit AS DECIMAL(10,2)) END) IS NULL
)
