"""Streaming ingestion, keyed state and idempotent sinks."""
