-- uses: upsert_export_into_star, customer_dim_history
WITH l AS (
    SELECT f.*, coalesce(
        (SELECT max_by(struct_pack(r := h.region), h.version) FROM customer_dim_history h
         WHERE h.customer_id = f.customer_id AND f.order_date IS NOT NULL
           AND (h.valid_from IS NULL OR CAST(h.valid_from AT TIME ZONE 'UTC' AS DATE) <= f.order_date)),
        (SELECT any_value(struct_pack(r := h.region)) FROM customer_dim_history h
         WHERE h.customer_id = f.customer_id AND h.version = 1)) AS a
    FROM upsert_export_into_star f
), g AS (
    SELECT a.r AS region, COUNT(DISTINCT order_id) AS order_count, COUNT(DISTINCT customer_id) AS customer_count,
           CAST(SUM(sales) AS DECIMAL(20,2)) AS total_sales, CAST(SUM(profit) AS DECIMAL(20,2)) AS total_profit
    FROM l WHERE a IS NOT NULL GROUP BY a.r
), u AS (
    SELECT *, CAST(total_profit * 100 AS HUGEINT) AS n, NULLIF(CAST(total_sales * 100 AS HUGEINT), 0) AS d FROM g
)
SELECT * EXCLUDE (n, d),
       CAST(CAST(sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(20,2)) AS profit_margin_pct
FROM u
