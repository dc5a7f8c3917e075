"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row in a ``select`` or ``withColumn`` whose result is referenced multiple times.

    The optimizer inlines a regular column's expression into every filter, window and projection that references it.
    It does not inline through a generator, and this one yields exactly one row per input row.
    """
    return F.explode(F.array(expr))
