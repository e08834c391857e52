"""Tonearm: a Spark data lake for music-streaming events."""

__version__ = "0.1.0"
