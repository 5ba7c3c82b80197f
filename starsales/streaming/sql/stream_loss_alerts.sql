-- One alert per delivered file line whose converted profit is below zero.
SELECT DISTINCT ON (source_file, line_no)
       source_file, line_no, CASE WHEN regexp_full_match(row_id, '[0-9]+') THEN TRY_CAST(row_id AS BIGINT) END AS row_id, order_id, customer_id,
       CASE WHEN regexp_full_match(profit, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(profit AS DECIMAL(10,2)) END AS profit, exported_at
FROM sales_export
WHERE CASE WHEN regexp_full_match(profit, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(profit AS DECIMAL(10,2)) END < 0
