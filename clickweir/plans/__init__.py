"""Predefined reports over a directory of stored tables, each a function of ``(spark, data_dir)``.

Streaming reports replay the stored feed through the actual job, using a fresh output and checkpoint in the shared
scratch directory, and return the job's output. Where a result can be expressed in SQL, a constant next to the report
holds a DuckDB reference query, written for clarity rather than speed, and the tests validate the report against it.
"""
