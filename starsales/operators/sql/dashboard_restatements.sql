WITH figures AS (
    SELECT snapshot_id, report_name, group_label, CAST(sum(total_sales) AS DECIMAL(20,2)) AS sales,
           CAST(sum(total_profit) AS DECIMAL(20,2)) AS profit
    FROM dashboard_snapshots WHERE report_name IS NOT NULL GROUP BY ALL),
versions AS (
    SELECT report_name, snapshot_id, lag(snapshot_id) OVER (PARTITION BY report_name ORDER BY snapshot_id) AS previous
    FROM (SELECT DISTINCT report_name, snapshot_id FROM figures)),
later AS (SELECT v.previous, f.* FROM figures f JOIN versions v USING (report_name, snapshot_id) WHERE previous IS NOT NULL),
earlier AS (SELECT v.snapshot_id AS next, f.* FROM figures f
            JOIN versions v ON v.report_name = f.report_name AND v.previous = f.snapshot_id)
SELECT coalesce(l.snapshot_id, e.next) AS snapshot_id, coalesce(l.report_name, e.report_name) AS report_name,
       coalesce(l.group_label, e.group_label) AS group_label, coalesce(l.previous, e.snapshot_id) AS previous_snapshot_id,
       CASE WHEN e.next IS NULL THEN 'added' WHEN l.snapshot_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       e.sales AS previous_sales, l.sales AS current_sales, e.profit AS previous_profit, l.profit AS current_profit
FROM later l FULL JOIN earlier e ON l.snapshot_id = e.next AND l.report_name = e.report_name
                                AND l.group_label IS NOT DISTINCT FROM e.group_label
WHERE e.next IS NULL OR l.snapshot_id IS NULL
   OR l.sales IS DISTINCT FROM e.sales OR l.profit IS DISTINCT FROM e.profit
