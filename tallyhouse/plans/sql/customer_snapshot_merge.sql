FROM {customer_history}
