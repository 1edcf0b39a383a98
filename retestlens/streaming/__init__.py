"""Continuous ingestion and monitoring of the arriving log."""
