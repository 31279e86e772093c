WITH steps AS (
    SELECT step, count(*) AS at_risk, count(*) FILTER (tenure <= 30 * step) AS cancels
    FROM (SELECT *, end_date - start_date AS tenure, unnest(range(1, 26))::INT AS step
          FROM {first_memberships})
    WHERE start_date + 30 * step <= DATE '2025-12-31'
      AND (step = 1 OR tenure IS NULL OR tenure > 30 * (step - 1))
    GROUP BY step
)
SELECT *, cancels / at_risk AS hazard,
       product(1 - cancels / at_risk) OVER (ORDER BY step) AS survival
FROM steps
