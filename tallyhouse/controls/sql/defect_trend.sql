WITH flagged AS (
    SELECT *, geo_id IS NULL AS no_geo, least(quantity, unit_price) <= 0 AS bad,
           customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM raw_customers)
               AS orphan
    FROM (SELECT *, count(*) AS copies FROM raw_orders GROUP BY ALL)
)
SELECT date_trunc('month', order_date::DATE)::DATE AS month_start, channel_id,
       count(*) AS order_lines, sum(copies - 1)::BIGINT AS replayed_rows,
       count(*) FILTER (no_geo) AS null_geo_lines, count(*) FILTER (orphan) AS orphan_lines,
       count(*) FILTER (bad) AS bad_value_lines,
       count(*) FILTER (no_geo OR orphan OR bad) AS flagged_lines,
       coalesce(sum(quantity * unit_price) FILTER (no_geo OR orphan OR bad), 0)::DECIMAL(18, 2)
           AS flagged_revenue,
       (100 * flagged_lines / order_lines)::DECIMAL(28, 10)::DECIMAL(18, 2) AS flagged_pct
FROM flagged
GROUP BY 1, 2
