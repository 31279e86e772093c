WITH spend AS (
    SELECT 'FY' || year(order_date) || '-Q' || quarter(order_date) AS fiscal_period, customer_id,
           coalesce(sum(revenue), 0) AS spent
    FROM {calendar_orders}
    GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY fiscal_period ORDER BY spent DESC, customer_id) AS place
    FROM spend
    WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT *, NULL FROM spend WHERE customer_id IS NULL
)
SELECT fiscal_period, count(customer_id) AS buyers, sum(spent)::DECIMAL(18, 2) AS revenue,
       min(customer_id) FILTER (place = 1) AS largest_customer_id,
       (100 * sum(spent) FILTER (place = 1) / nullif(sum(spent), 0))
           ::DECIMAL(28, 10)::DECIMAL(18, 2) AS largest_share_pct,
       (100 * sum(spent) FILTER (place <= 10) / nullif(sum(spent), 0))
           ::DECIMAL(28, 10)::DECIMAL(18, 2) AS leaders_share_pct
FROM ranked
GROUP BY fiscal_period
