"""Batch jobs that enrich, load, maintain and audit the tables."""
