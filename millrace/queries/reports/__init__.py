"""Queries that report on the log, the relay, payloads and traffic."""
