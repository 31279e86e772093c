WITH lines AS (FROM {orders_as_of_version} WHERE year(order_date) IN (2024, 2025)),
attributed (order_date, geo_id, earliest, as_of, latest) AS (
    SELECT order_date, geo_id, revenue, 0, 0
    FROM lines LEFT JOIN {first_customer_versions} USING (customer_id)
    UNION ALL SELECT order_date, customer_geo_id, 0, revenue, 0 FROM lines
    UNION ALL SELECT order_date, geo_id, 0, 0, revenue
    FROM lines LEFT JOIN (FROM {customer_history} WHERE valid_to IS NULL) USING (customer_id)
)
SELECT year(order_date)::INT AS year, geo_id,
       coalesce(sum(earliest), 0)::DECIMAL(18, 2) AS revenue_earliest,
       coalesce(sum(as_of), 0)::DECIMAL(18, 2) AS revenue_as_of,
       coalesce(sum(latest), 0)::DECIMAL(18, 2) AS revenue_current
FROM attributed
GROUP BY ALL
