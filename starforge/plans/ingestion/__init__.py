"""Ingest fetched calendar pages into the landing layer."""
