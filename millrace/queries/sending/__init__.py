"""Queries that publish rows and relay topics."""
