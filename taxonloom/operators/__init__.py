"""Reusable DataFrame transformations for the ingestion jobs."""
