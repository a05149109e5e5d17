"""Continuous versions of ingest, candles and indicators (Structured Streaming)."""
