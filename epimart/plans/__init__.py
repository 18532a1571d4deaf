"""End-to-end pipelines that chain ingestion, curation, loading and validation."""
