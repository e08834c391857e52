"""Crash-safe, idempotent Parquet writers."""
