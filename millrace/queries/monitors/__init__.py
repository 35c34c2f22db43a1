"""Queries that monitor live streams."""
