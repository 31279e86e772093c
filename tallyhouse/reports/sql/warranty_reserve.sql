WITH triangle AS {warranty_triangle},
factors AS (
    SELECT a.age_months AS from_age,
           coalesce(sum(b.cumulative_cost) / nullif(sum(a.cumulative_cost), 0), 1) AS factor
    FROM triangle a
    JOIN triangle b ON a.cohort_month = b.cohort_month AND b.age_months = a.age_months + 1
    GROUP BY ALL
)
SELECT cohort_month, age_months, cumulative_cost AS cost_to_date,
       cumulative_cost * coalesce(product(factor), 1) AS ultimate_cost,
       ultimate_cost - cumulative_cost AS reserve
FROM triangle LEFT JOIN factors ON from_age >= age_months
WHERE age_months = latest_age
GROUP BY 1, 2, 3
