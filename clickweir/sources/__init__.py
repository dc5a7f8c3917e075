"""Batch and streaming readers for event files and stored tables."""
