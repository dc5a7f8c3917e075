"""Streaming query runners and keyed stateful operators that are not built into Spark."""
