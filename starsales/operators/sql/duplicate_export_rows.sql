-- File lines delivered more than once, with their number of copies.
SELECT source_file, line_no, min(row_id) AS row_id, CAST(count(*) AS BIGINT) AS copies
FROM sales_export
GROUP BY source_file, line_no
HAVING count(*) > 1
