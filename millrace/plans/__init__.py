"""Batch jobs and reports over whole tables."""
