"""Structured Streaming versions of the ingest, merge and session jobs."""
