"""Validation, schema inference and ingestion of raw CSV uploads from external sites."""
