"""Queries that run a single publish or ingest step in isolation, for inspection or benchmarking."""
