WITH events AS (
    SELECT date_trunc('month', event_date::DATE) AS month, coalesce(mrr_delta, 0) AS booked,
           CASE event_type WHEN 'signup' THEN 5.99 WHEN 'cancel' THEN -5.99 END AS due
    FROM (SELECT DISTINCT * FROM {events_received})
    WHERE event_date >= '2024-01-01'
),
sums AS (
    SELECT month_start,
           sum(booked) FILTER (month < month_start) AS opening_mrr,
           sum(due) FILTER (month = month_start AND due > 0) AS new_mrr,
           sum(due) FILTER (month = month_start AND due < 0) AS churned_mrr,
           sum(booked - due) FILTER (month = month_start) AS mispriced_mrr,
           sum(booked) FILTER (month = month_start AND due IS NULL) AS unclassified_mrr,
           sum(booked) AS closing_mrr
    FROM {calendar_months} LEFT JOIN events ON month <= month_start
    GROUP BY month_start
)
SELECT month_start,
       coalesce(opening_mrr, 0)::DECIMAL(18, 2) AS opening_mrr,
       coalesce(new_mrr, 0)::DECIMAL(18, 2) AS new_mrr,
       coalesce(churned_mrr, 0)::DECIMAL(18, 2) AS churned_mrr,
       coalesce(mispriced_mrr, 0)::DECIMAL(18, 2) AS mispriced_mrr,
       coalesce(unclassified_mrr, 0)::DECIMAL(18, 2) AS unclassified_mrr,
       coalesce(closing_mrr, 0)::DECIMAL(18, 2) AS closing_mrr
FROM sums
