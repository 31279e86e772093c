-- Each cancel ends a run of events. A run that holds a signup is a span.
WITH runs AS (
    SELECT *, count(*) FILTER (event_type = 'cancel') OVER (
               PARTITION BY customer_id ORDER BY event_date, event_id, event_type DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
    FROM {membership_events}
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY run))::INT AS span_no,
       min(event_date) FILTER (event_type = 'signup') AS start_date,
       min(event_date) FILTER (event_type = 'cancel') AS end_date,
       (coalesce(end_date, DATE '2025-12-31') - start_date)::INT AS tenure_days
FROM runs
GROUP BY customer_id, run
HAVING start_date IS NOT NULL
