SELECT *, (quantity * unit_price::DECIMAL(24, 2))::DECIMAL(18, 2) AS revenue,
       (quantity * unit_cost::DECIMAL(24, 2))::DECIMAL(18, 2) AS cogs
FROM {staged_orders}
