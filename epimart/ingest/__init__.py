"""Ingest the landed responses of both feeds into the raw archive."""
