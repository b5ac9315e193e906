"""Structured Streaming forms of feed ingest, running word counts and record upserts."""
