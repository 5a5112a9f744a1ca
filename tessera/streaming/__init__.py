"""Structured Streaming versions of the ingest, profile, tile, monitoring and request jobs."""
