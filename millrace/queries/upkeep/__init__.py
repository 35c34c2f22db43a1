"""Queries that rewrite, repair and export stored tables."""
