"""Data quality checks: reconciliation of two table versions, and referential integrity."""
