"""Ingestion, cleaning and data quality monitoring for the authorisation feed."""
