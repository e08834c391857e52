"""Batch jobs that build, publish and maintain the stored tables."""
