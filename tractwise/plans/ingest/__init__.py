"""Ingest downloaded archives into filtered tables of string columns."""
