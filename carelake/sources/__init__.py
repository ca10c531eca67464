"""Readers: raw tables, files, database extracts, the ingest list and audit."""
