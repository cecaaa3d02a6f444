"""Structured Streaming: broker ingest into bronze and live position keeping."""
