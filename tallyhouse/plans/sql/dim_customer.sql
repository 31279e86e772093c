SELECT customer_id || '@' || valid_from AS customer_sk, *, valid_to IS NULL AS is_current
FROM {customer_history}
