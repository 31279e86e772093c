WITH lines AS {calendar_orders},
channel_days AS (
    SELECT channel_id, DATE '2024-01-01' + unnest(range(731))::INT AS date_day
    FROM (SELECT DISTINCT channel_id FROM lines)
),
counts AS (
    SELECT d.channel_id, date_day, count(order_date) AS order_lines
    FROM channel_days d
    LEFT JOIN lines ON order_date = date_day AND lines.channel_id IS NOT DISTINCT FROM d.channel_id
    GROUP BY ALL
),
compared AS (
    SELECT *, if(count(*) OVER w = 28, median(order_lines) OVER w, NULL) AS usual_lines
    FROM counts
    WINDOW w AS (PARTITION BY channel_id ORDER BY date_day
                 ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *,
       CASE WHEN (order_lines - usual_lines) ** 2 <= 16 * greatest(usual_lines, 1) THEN NULL
            WHEN 2 * order_lines < usual_lines THEN 'drop'
            WHEN order_lines > 1.5 * usual_lines THEN 'spike' END AS alert
FROM compared
