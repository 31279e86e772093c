WITH amounts AS (
    SELECT date_trunc('month', o_orderdate)::DATE AS ordered,
           date_trunc('month', l_shipdate)::DATE AS shipped,
           l_extendedprice * (1 - l_discount) AS amount
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE ordered IS NOT NULL AND shipped IS NOT NULL AND isfinite(amount)
),
entries (month_start, on_order, on_shipment, deferred) AS (
    SELECT ordered, amount, 0, if(shipped > ordered, amount, 0) FROM amounts
    UNION ALL SELECT shipped, 0, amount, 0 FROM amounts
)
SELECT month_start, sum(on_order) AS order_date_revenue, sum(on_shipment) AS ship_date_revenue,
       sum(deferred) AS deferred_revenue
FROM entries GROUP BY ALL
