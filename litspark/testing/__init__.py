"""Helpers for comparing a job's result with a DuckDB statement of the same rule."""
