-- Stored lines next to the export's latest restatement of the same row id.
WITH e AS (
    SELECT CASE WHEN regexp_full_match(row_id, '[0-9]+') THEN TRY_CAST(row_id AS BIGINT) END AS row_id, sales, profit, source_file, line_no, exported_at
    FROM sales_export
), v AS (
    SELECT row_id, count(DISTINCT (source_file, line_no)) AS versions FROM e
    WHERE row_id IS NOT NULL GROUP BY row_id
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY row_id
                                     ORDER BY exported_at DESC, source_file DESC, line_no DESC) AS rn
        FROM e WHERE row_id IS NOT NULL)
    WHERE rn = 1
)
SELECT f.row_id, CAST(v.versions AS BIGINT) AS versions,
       f.sales AS stored_sales, f.profit AS stored_profit,
       CASE WHEN regexp_full_match(l.sales, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(l.sales AS DECIMAL(10,2)) END AS latest_sales,
       CASE WHEN regexp_full_match(l.profit, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(l.profit AS DECIMAL(10,2)) END AS latest_profit
FROM fact_orders f JOIN v ON f.row_id = v.row_id JOIN latest l ON l.row_id = f.row_id
