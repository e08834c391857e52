"""Readers for the raw topics and the bronze tables."""
