"""Ingestion, export and maintenance jobs for the stored tables."""
