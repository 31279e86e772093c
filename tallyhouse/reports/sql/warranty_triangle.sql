WITH cohorts AS (
    SELECT month_start AS cohort_month, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
           date_diff('month', month_start, DATE '2025-12-01') AS latest_age
    FROM {calendar_orders} GROUP BY month_start
),
cells AS (SELECT *, unnest(range(latest_age + 1))::INT AS age_months FROM cohorts)
SELECT cells.cohort_month, age_months, latest_age, units_sold,
       count(claim_id) FILTER (claim_age = age_months) AS claims,
       count(claim_id) AS cumulative_claims,
       coalesce(sum(cost_to_company), 0)::DECIMAL(18, 2) AS cumulative_cost
FROM cells
LEFT JOIN {claims_with_cohort} c
    ON c.cohort_month = cells.cohort_month AND claim_age <= age_months
    AND claim_type = 'warranty' AND claim_date <= DATE '2025-12-31'
GROUP BY 1, 2, 3, 4
