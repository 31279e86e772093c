WITH sold AS (
    SELECT product_id, geo_id, month_start AS sold_in, sum(revenue) AS amount
    FROM {calendar_orders} GROUP BY ALL
),
filled AS (
    SELECT product_id, geo_id, month_start,
           coalesce(sum(amount) FILTER (sold_in = month_start), 0)::DECIMAL(18, 2) AS revenue,
           coalesce(sum(amount) FILTER (sold_in <= month_start
                                        AND year(sold_in) = year(month_start)), 0)::DECIMAL(18, 2)
               AS revenue_ytd,
           nullif(sum(amount) FILTER (date_diff('month', sold_in, month_start) = 1), 0)
               AS month_ago,
           nullif(sum(amount) FILTER (date_diff('month', sold_in, month_start) = 12), 0) AS year_ago
    FROM (SELECT *, unnest((SELECT list(month_start) FROM {calendar_months})) AS month_start
          FROM sold)
    GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (month_ago, year_ago),
       (100 * (revenue - month_ago) / month_ago)::DECIMAL(28, 10)::DECIMAL(18, 1)
           AS revenue_mom_pct,
       (100 * (revenue - year_ago) / year_ago)::DECIMAL(28, 10)::DECIMAL(18, 1) AS revenue_yoy_pct
FROM filled
