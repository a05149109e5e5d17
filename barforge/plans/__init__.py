"""Whole jobs: table writers, backfills, ingest and the named queries."""
