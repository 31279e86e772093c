WITH sales AS (
    SELECT month_start, product_id, coalesce(sum(quantity), 0) AS q, coalesce(sum(revenue), 0) AS r
    FROM {calendar_orders} GROUP BY ALL
),
months AS (SELECT month_start, sum(q) AS q, sum(r) AS r FROM sales GROUP BY ALL),
prices AS (
    SELECT now.month_start,
           sum(now.r - (now.q * (past.r / past.q))::DECIMAL(28, 6)::DECIMAL(18, 2)) AS effect
    FROM sales now
    JOIN sales past
        ON now.month_start = past.month_start + INTERVAL 1 YEAR
        AND now.product_id IS NOT DISTINCT FROM past.product_id
    WHERE now.q != 0 AND past.q != 0
    GROUP BY ALL
)
SELECT now.month_start, past.r::DECIMAL(18, 2) AS prior_revenue,
       (now.q * (past.r / past.q))::DECIMAL(28, 6)::DECIMAL(18, 2) - past.r AS volume_effect,
       coalesce(effect, 0) AS price_effect,
       now.r - past.r - volume_effect - price_effect AS mix_effect,
       now.r::DECIMAL(18, 2) AS revenue
FROM months now
JOIN months past ON now.month_start = past.month_start + INTERVAL 1 YEAR
LEFT JOIN prices ON prices.month_start = now.month_start
WHERE now.q != 0 AND past.q != 0
