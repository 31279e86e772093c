SELECT 'dim_geo' AS relation, * RENAME (geo_id AS member_id) FROM {staged_geo}
UNION ALL BY NAME
SELECT 'dim_channel' AS relation, * RENAME (channel_id AS member_id) FROM raw_channels
UNION ALL BY NAME
SELECT 'dim_product' AS relation, * RENAME (product_id AS member_id) FROM raw_products
