SELECT * REPLACE (nullif(claim_type, '') AS claim_type, nullif(resolution, '') AS resolution)
FROM {staged_claims}
