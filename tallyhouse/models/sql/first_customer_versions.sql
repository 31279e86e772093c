SELECT DISTINCT ON (customer_id) * FROM {dim_customer} ORDER BY customer_id, valid_from
