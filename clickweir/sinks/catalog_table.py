"""Upserts into a catalog table with native MERGE support, such as Delta Lake or Iceberg."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CatalogTable:
    """An existing catalog table that is unique on ``keys``. For plain Parquet, use ``KeyedTable``."""

    name: str
    keys: Sequence[str]

    def upsert_batch(self, batch: DataFrame, _batch_id: int) -> None:
        """Upsert ``batch``, updating rows with matching keys and inserting the rest.

        Key comparison is null-safe, so retrying a micro-batch is idempotent.
        """
        conditions = (
            F.col(f"{self.name}.{key}").eqNullSafe(F.col(f"_changes.{key}"))
            for key in self.keys
        )
        merge = batch.alias("_changes").mergeInto(
            self.name, functools.reduce(operator.and_, conditions)
        )
        merge.whenMatched().updateAll().whenNotMatched().insertAll().merge()
