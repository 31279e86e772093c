WITH lags AS (
    SELECT *,
           claim_date - (SELECT min(order_date::DATE) FROM raw_orders WHERE order_id = c.order_id)
               AS days
    FROM {staged_claims} c
    WHERE claim_type IN ('warranty', 'return')
)
SELECT claim_type,
       CASE WHEN days > 90 THEN 'very_late' WHEN days > 45 THEN 'late'
            WHEN days >= 0 THEN 'within_window' WHEN days < 0 THEN 'before_order'
            ELSE 'unknown_order' END AS timing,
       count(*) AS claims, coalesce(sum(cost_to_company), 0)::DECIMAL(18, 2) AS claim_cost,
       (100 * count(*) / sum(count(*)) OVER (PARTITION BY claim_type))
           ::DECIMAL(28, 10)::DECIMAL(18, 2) AS share_pct
FROM lags
GROUP BY 1, 2
