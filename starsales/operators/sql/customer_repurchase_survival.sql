-- Waits between purchase days, the last one of each customer still open.
WITH d AS (
    SELECT DISTINCT customer_id, order_date FROM fact_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), w AS (
    SELECT LEAD(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next, order_date,
           (SELECT MAX(order_date) FROM d) AS until
    FROM d
), l AS (
    SELECT CAST(coalesce(next, until) - order_date AS INTEGER) AS days, next IS NOT NULL AS ended FROM w
), r AS (
    SELECT e.days, (SELECT COUNT(*) FROM l WHERE l.days >= e.days) AS at_risk, COUNT(*) AS reordered
    FROM l e WHERE ended GROUP BY e.days
)
SELECT days, at_risk, reordered,
       (SELECT product(1 - s.reordered / s.at_risk) FROM r s WHERE s.days <= r.days) AS waiting_share
FROM r
