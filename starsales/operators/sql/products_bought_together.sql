WITH baskets AS (SELECT DISTINCT order_id, product_id FROM fact_orders
                 WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
per_product AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY ALL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_count,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (any_value(pa.n) * any_value(pb.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN per_product pa ON pa.product_id = a.product_id JOIN per_product pb ON pb.product_id = b.product_id
GROUP BY 1, 2
