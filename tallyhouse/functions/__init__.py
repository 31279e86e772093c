"""Column expressions for exact money arithmetic, dates, strict parsing and governed metrics."""
