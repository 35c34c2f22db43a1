"""Queries that load messages into warehouse tables."""
