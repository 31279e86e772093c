WITH activity AS (
    SELECT order_date AS day, sum(revenue) AS revenue, sum(cogs) AS cogs, sum(quantity) AS units
    FROM {calendar_orders} GROUP BY ALL
    UNION ALL BY NAME
    SELECT event_date AS day, sum(mrr_delta) AS mrr_delta,
           count(*) FILTER (event_type = 'signup') - count(*) FILTER (event_type = 'cancel') AS net
    FROM {calendar_events} GROUP BY ALL
    UNION ALL BY NAME
    SELECT claim_date AS day, count(*) AS claims
    FROM {calendar_claims} WHERE claim_type = 'warranty' GROUP BY ALL
)
SELECT date_day,
       coalesce(sum(revenue) FILTER (day >= month_start), 0)::DECIMAL(18, 2) AS revenue_mtd,
       coalesce(sum(cogs) FILTER (day >= month_start), 0)::DECIMAL(18, 2) AS cogs_mtd,
       coalesce(sum(units) FILTER (day >= month_start), 0)::BIGINT AS units_mtd,
       (100 * (revenue_mtd - cogs_mtd) / nullif(revenue_mtd, 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
           AS gross_margin_mtd_pct,
       coalesce(sum(claims) FILTER (day >= month_start), 0)::BIGINT AS warranty_claims_mtd,
       coalesce(sum(revenue) FILTER (year(day) = year(date_day)), 0)::DECIMAL(18, 2) AS revenue_ytd,
       coalesce(sum(net), 0)::BIGINT AS active_subscribers,
       coalesce(sum(mrr_delta), 0)::DECIMAL(18, 2) AS mrr
FROM {calendar_days} LEFT JOIN activity ON day <= date_day
GROUP BY date_day
