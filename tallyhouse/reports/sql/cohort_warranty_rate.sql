SELECT * EXCLUDE (latest_age, cumulative_cost),
       (100 * cumulative_claims / nullif(units_sold, 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
           AS cohort_rate_pct
FROM {warranty_triangle}
