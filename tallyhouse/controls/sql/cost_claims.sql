SELECT claim_id, order_id, claim_type, count(order_date) > 0 AS order_known, cost_to_company,
       max(CASE claim_type WHEN 'warranty' THEN unit_cost WHEN 'return' THEN unit_price END)
           AS expected_cost,
       cost_to_company - expected_cost AS variance
FROM raw_returns_warranty LEFT JOIN raw_orders USING (order_id)
GROUP BY claim_id, order_id, claim_type, cost_to_company
