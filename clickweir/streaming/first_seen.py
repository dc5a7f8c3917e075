"""First-occurrence detection and deduplication for streams, using map-side partial aggregation.

Streaming ``dropDuplicates`` shuffles every duplicate of a key to the task that holds its state. An aggregation shuffles
only one row per key and task, so these helpers track the first and latest micro-batch in which each key occurred. The
two are equal only when the key is new. Micro-batches are identified by their start timestamp, which is stored in the
checkpoint, so a retry flags the same keys as new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BATCH_TIME = "_batch_time"


def with_batch_timestamp(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp column required by ``is_first_batch``."""
    return stream.withColumn(_BATCH_TIME, F.current_timestamp())


def is_first_batch() -> Column:
    """Return an aggregate that is true in the micro-batch where its group first occurs. Requires update mode."""
    return F.min(_BATCH_TIME) == F.max(_BATCH_TIME)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, on first arrival, no matter how late duplicates arrive. Requires update mode."""
    flagged_df = (
        with_batch_timestamp(stream)
        .groupBy(*stream.columns)
        .agg(is_first_batch().alias("_is_new"))
    )
    return flagged_df.filter("_is_new").drop("_is_new")
