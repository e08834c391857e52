"""Structured Streaming jobs that either process all available input or run until stopped."""
