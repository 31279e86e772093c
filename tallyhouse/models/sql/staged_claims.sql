SELECT * REPLACE (claim_date::DATE AS claim_date) FROM raw_returns_warranty
