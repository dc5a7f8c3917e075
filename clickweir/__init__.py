"""Restartable clickstream jobs and reports on PySpark."""
