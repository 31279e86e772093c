WITH purchases AS (
    SELECT DISTINCT customer_id, order_date, order_id, product_id, ring_model
    FROM {staged_orders} JOIN raw_products USING (product_id)
    WHERE customer_id IS NOT NULL
),
moves AS (
    SELECT customer_id, lag(ring_model) OVER w AS from_model, ring_model AS to_model,
           order_date - lag(order_date) OVER w AS days
    FROM purchases
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id, product_id)
    QUALIFY row_number() OVER w > 1
)
SELECT from_model, to_model, count(*) AS moves, count(DISTINCT customer_id) AS customers,
       avg(days) AS mean_days
FROM moves GROUP BY ALL
