"""Batch analytics over events and the output tables of the streaming jobs."""
