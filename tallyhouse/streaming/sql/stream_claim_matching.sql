WITH first_rows AS (
    SELECT order_id, min(order_date::DATE) AS order_date FROM {orders_received} GROUP BY order_id
)
SELECT claim_id, order_id, claim_date, order_date IS NOT NULL AS matched, order_date,
       (claim_date - order_date)::INT AS lag_days
FROM {staged_claims} LEFT JOIN first_rows USING (order_id)
