WITH ids AS (
    SELECT 'orders' AS source, order_id AS id_value, count(*) AS raw_rows,
           count(DISTINCT o) AS staged_rows
    FROM {orders_received} o GROUP BY order_id
    UNION ALL
    SELECT 'subscription_events', event_id, count(*), count(DISTINCT e)
    FROM {events_received} e GROUP BY event_id
)
SELECT *, staged_rows > 1 AS is_conflict FROM ids WHERE id_value IS NOT NULL AND raw_rows > 1
