"""Idempotent keyed tables, topic publishing and per-topic routing."""
