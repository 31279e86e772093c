WITH records AS (
    SELECT customer_id, geo_id, acquisition_channel_id, TIMESTAMP '2024-01-01' AS loaded_at
    FROM raw_customers
    UNION
    SELECT customer_id, geo_id, acquisition_channel_id, extracted_at FROM customer_extracts
),
compared AS (
    SELECT loaded_at, v.customer_id IS NULL AS is_new, r.geo_id IS DISTINCT FROM v.geo_id AS moved,
           r.acquisition_channel_id IS DISTINCT FROM v.acquisition_channel_id AS rechannelled
    FROM records r
    LEFT JOIN {customer_history} v
        ON r.customer_id = v.customer_id
        AND valid_from < loaded_at AND loaded_at <= coalesce(valid_to, 'infinity')
)
SELECT loaded_at, count(*) AS records, count(*) FILTER (is_new) AS new_customers,
       count(*) FILTER (moved AND NOT is_new) AS geo_changes,
       count(*) FILTER (rechannelled AND NOT is_new) AS channel_changes,
       count(*) FILTER (NOT (is_new OR moved OR rechannelled)) AS unchanged
FROM compared
GROUP BY ALL
