"""Validation and loading of delivered files ahead of aggregation."""
