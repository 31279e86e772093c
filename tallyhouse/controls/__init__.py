"""Data quality and reconciliation controls, and audits for investigating their findings."""
