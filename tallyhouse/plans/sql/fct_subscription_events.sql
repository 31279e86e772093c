SELECT event_id, strftime(date_day, '%Y%m%d')::INT AS date_id, customer_sk, customer_id,
       valid_from AS customer_valid_from, event_type, plan_price, mrr_delta
FROM {staged_events}
LEFT JOIN {first_customer_versions} USING (customer_id)
LEFT JOIN {calendar_days} ON event_date = date_day
