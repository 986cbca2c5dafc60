"""Sinks: partitioned tables with idempotent rewrites, and the topic."""
