"""Data quality audits for source data, catalog matching and the stored star schema."""
