"""Fraud claims: case and charge tables, aggregates and downstream investigations."""
