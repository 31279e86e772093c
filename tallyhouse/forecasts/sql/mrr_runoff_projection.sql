WITH RECURSIVE hazards AS {churn_hazard},
members (round_no, step, expected) AS (
    SELECT 0, 1 + (DATE '2025-12-31' - start_date) // 30, count(*)::DOUBLE
    FROM {first_memberships} WHERE end_date IS NULL GROUP BY 2
    UNION ALL
    SELECT round_no + 1, step + 1, expected * (1 - coalesce(hazard, 0.02))
    FROM members LEFT JOIN hazards USING (step)
    WHERE round_no < 12
)
SELECT n::INT AS round_no, coalesce(sum(expected), 0) AS expected_subscribers,
       5.99 * expected_subscribers AS mrr, 12 * mrr AS arr
FROM range(13) AS ahead(n) LEFT JOIN members ON members.round_no = n
GROUP BY n
