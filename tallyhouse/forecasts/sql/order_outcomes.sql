SELECT order_id, order_date, ring_model,
       EXISTS (FROM {staged_claims} c WHERE c.order_id = o.order_id
               AND claim_date BETWEEN order_date AND order_date + 45) AS claimed
FROM (SELECT order_id, min(order_date) AS order_date, min(product_id) AS product_id
      FROM {staged_orders} GROUP BY ALL) o
LEFT JOIN raw_products USING (product_id)
