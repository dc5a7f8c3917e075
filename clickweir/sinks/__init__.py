"""Idempotent micro-batch sinks."""
