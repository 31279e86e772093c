SELECT * EXCLUDE (return_claims), last_day(month_start) + 45 AS window_closes,
       window_closes > DATE '2025-12-31' AS is_immature,
       if(is_immature, window_closes - DATE '2025-12-31', 0)::INT AS days_to_mature
FROM {mart_warranty_rate}
