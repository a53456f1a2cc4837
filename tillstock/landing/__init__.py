"""Arrival checks, ingestion and data quality audits for nightly files in the landing folder."""
