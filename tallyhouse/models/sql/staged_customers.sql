SELECT * REPLACE (signup_date::DATE AS signup_date) FROM raw_customers
