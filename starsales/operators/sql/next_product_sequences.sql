-- Sub-categories bought on a customer's next day of buying after each product, against their usual share.
WITH bought AS (
    SELECT DISTINCT f.customer_id, f.order_date, f.product_id, p.sub_category
    FROM fact_orders f JOIN dim_products p ON f.product_id = p.product_id
    WHERE f.customer_id IS NOT NULL AND f.order_date IS NOT NULL
), returns AS (
    SELECT customer_id, order_date, MIN(later) AS next_date
    FROM (SELECT DISTINCT customer_id, order_date FROM bought)
    JOIN (SELECT DISTINCT customer_id AS buyer, order_date AS later FROM bought)
      ON buyer = customer_id AND later > order_date
    GROUP BY 1, 2
), kinds AS (
    SELECT DISTINCT r.customer_id, r.order_date, r.next_date, b.sub_category AS next_sub_category
    FROM returns r JOIN bought b ON b.customer_id = r.customer_id AND b.order_date = r.next_date
    WHERE b.sub_category IS NOT NULL
), purchases AS (
    SELECT product_id, COUNT(*) AS n FROM bought JOIN returns USING (customer_id, order_date) GROUP BY 1
), usual AS (
    SELECT next_sub_category, COUNT(*) AS n FROM kinds GROUP BY 1
), pairs AS (
    SELECT b.product_id, k.next_sub_category, COUNT(*) AS n, MEDIAN(k.next_date - k.order_date) AS days
    FROM bought b JOIN kinds k USING (customer_id, order_date) GROUP BY 1, 2
)
SELECT s.product_id, s.next_sub_category, p.n AS purchase_count, s.n AS followed_count,
       CAST(((20000 * s.n + p.n) // (2 * p.n)) * 0.01 AS DECIMAL(20,2)) AS followed_pct,
       CAST(s.n AS DOUBLE) * (SELECT COUNT(*) FROM returns) / (p.n * u.n) AS lift,
       CAST(s.days AS DOUBLE) AS median_days
FROM pairs s JOIN purchases p USING (product_id) JOIN usual u USING (next_sub_category)
