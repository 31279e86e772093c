WITH split AS (
    SELECT line_id,
           regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),){10}') AS has_shape,
           [nullif(if(starts_with(field, '"'), field[2:-3], field[:-2]), '')
            FOR field IN regexp_extract_all(line_text || ',', '(?:"(?:[^"]|"")*"|[^",]*),')] AS f
    FROM order_csv_lines
    WHERE line_no != 1
),
judged AS (
    SELECT line_id, f,
           CASE WHEN has_shape IS NOT TRUE THEN 'bad_shape'
                WHEN f[4] IS NOT NULL AND NOT coalesce(
                         regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         AND try_cast(f[4] AS DATE) >= DATE '0001-01-01', false)
                    THEN 'bad_date'
                WHEN len([x FOR x IN [f[1], f[2], f[3], f[5], f[6], f[7]] IF x IS NOT NULL AND (
                          NOT regexp_full_match(x, '-?[0-9]+')
                          OR try_cast(x AS BIGINT) IS NULL)]) > 0
                  OR len([x FOR x IN f[8:10] IF x IS NOT NULL AND (
                          NOT regexp_full_match(x, '-?[0-9]+(\.[0-9]{1,2})?')
                          OR try_cast(x AS DECIMAL(18, 2)) IS NULL)]) > 0
                  OR f[7] IS NOT NULL AND try_cast(f[7] AS INT) IS NULL
                    THEN 'bad_number'
                ELSE 'ok' END AS status
    FROM split
)
SELECT line_id, status, v[1]::BIGINT AS order_id, v[2]::BIGINT AS customer_id,
       v[3]::BIGINT AS product_id, v[4]::DATE AS order_date, v[5]::BIGINT AS geo_id,
       v[6]::BIGINT AS channel_id, v[7]::INT AS quantity, v[8]::DECIMAL(18, 2) AS unit_price,
       v[9]::DECIMAL(18, 2) AS unit_cost, v[10]::DECIMAL(18, 2) AS discount_amount
FROM (SELECT *, if(status = 'ok', f, NULL) AS v FROM judged)
