-- The eleven order-line columns of every export row, converted.
SELECT CASE WHEN regexp_full_match(row_id, '[0-9]+') THEN TRY_CAST(row_id AS BIGINT) END AS row_id,
       order_id,
       CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END AS order_date,
       CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(ship_date, '%m/%d/%Y') AS DATE) END AS ship_date,
       ship_mode,
       customer_id,
       product_id,
       CASE WHEN regexp_full_match(sales, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(sales AS DECIMAL(10,2)) END AS sales,
       CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
       CASE WHEN regexp_full_match(discount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(discount AS DECIMAL(4,2)) END AS discount,
       CASE WHEN regexp_full_match(profit, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(profit AS DECIMAL(10,2)) END AS profit
FROM sales_export
