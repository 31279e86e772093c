WITH records AS (
    SELECT customer_id, geo_id, acquisition_channel_id, TIMESTAMP '2024-01-01' AS valid_from
    FROM raw_customers
    UNION
    SELECT customer_id, geo_id, acquisition_channel_id, extracted_at FROM customer_extracts
),
openers AS (
    FROM records
    WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1
        OR geo_id IS DISTINCT FROM lag(geo_id) OVER w
        OR acquisition_channel_id IS DISTINCT FROM lag(acquisition_channel_id) OVER w
)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
FROM openers
