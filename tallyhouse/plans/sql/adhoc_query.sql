WITH spend AS (
    SELECT customer_id, count(*) AS order_lines,
           coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue
    FROM {priced_orders}
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY revenue DESC, customer_id))::INT AS place,
       customer_id, country, order_lines, revenue
FROM spend JOIN {customer_history} USING (customer_id) LEFT JOIN raw_geo USING (geo_id)
WHERE valid_to IS NULL
QUALIFY place <= 20
