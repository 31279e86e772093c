SELECT * REPLACE (if(state = '', NULL, state) AS state) FROM raw_geo
