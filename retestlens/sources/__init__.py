"""Readers, writers and ingestion of the inspection log."""
