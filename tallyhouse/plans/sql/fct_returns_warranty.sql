SELECT claim_id, order_id,
       if(year(claim_date) IN (2024, 2025), strftime(claim_date, '%Y%m%d')::INT, NULL) AS date_id,
       * EXCLUDE (claim_id, order_id, claim_date)
FROM {staged_claims}
