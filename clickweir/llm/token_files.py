"""Store a tokenized corpus as Parquet list columns, laid out for predicate pushdown and column pruning.

``tokens/`` holds one row per document, sorted by ``doc_id`` within and across files: ``doc_id, part, offset, n_tokens,
token_ids``. Row groups and pages are small, and page indexes cover ``doc_id`` and ``offset``, so selective reads skip
unrelated pages and metadata reads never scan the token ids. ``parts/`` holds one row per file with that file's start
offset in the global token stream. It is written last.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Literal, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweir.llm.arrays import to_list_array, unpack_list_array
from clickweir.llm.columns import to_valid_utf8

_TOKENS_SCHEMA = (
    "doc_id long, part int, offset long, n_tokens long, token_ids array<int>"
)
_PARTS_SCHEMA = "part int, part_start long, part_tokens long, longest long"

# There is one part per shuffle partition. Above this limit, Spark chooses the join strategy.
_MAX_BROADCAST_PARTS = 2_000_000


class Encoder(Protocol):
    def encode_batches(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text in input order. Input batches may be split, but must not be combined."""


@dataclass(frozen=True)
class StorageLayout:
    """Parquet settings for token ids. Dictionary encoding suits tokenized text; delta suits ids that are close in value."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 1024

    def writer_options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding must be dictionary or delta, not {self.encoding!r}"
            )
        return {
            "compression": "zstd",
            # Parquet v2 delta-encodes integer columns that have no dictionary.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Rows are large and vary in size, so check the page size far more often than the default.
            "parquet.page.size.row.check.min": 4,
            "parquet.page.size.row.check.max": 32,
        }


class TokenFiles:
    """Reader and writer for the token files under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tokens_folder = f"{path}/tokens"
        self.parts_folder = f"{path}/parts"

    def write(
        self,
        docs: DataFrame,
        encoder: Encoder,
        eos_id: int,
        layout: StorageLayout = StorageLayout(),
    ) -> TokenFiles:
        """Tokenize each row of ``docs``, append ``eos_id`` and write the result. The token files must not exist yet.

        A null or empty text is stored as just the EOS id. Rows with the same ``doc_id`` are all kept, ordered by text,
        and a null ``doc_id`` sorts first. Sorting precedes encoding because texts are smaller than their token ids.
        """
        sorted_docs = (
            docs.select(F.col("doc_id").cast("long"), to_valid_utf8().alias("text"))
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
            .withColumn("part", F.spark_partition_id())
        )
        tokens = sorted_docs.mapInArrow(
            lambda batches: _encode_token_rows(batches, encoder, eos_id), _TOKENS_SCHEMA
        )
        tokens.write.options(**layout.writer_options()).parquet(self.tokens_folder)

        aggregates = F.sum("n_tokens").alias("part_tokens"), F.max("n_tokens").alias(
            "longest"
        )
        part_start = F.sum("part_tokens").over(Window.orderBy("part")) - F.col(
            "part_tokens"
        )
        parts = (
            self._tokens()
            .groupBy("part")
            .agg(*aggregates)
            .withColumn("part_start", part_start)
        )
        parts.write.parquet(self.parts_folder)
        return self

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, token_ids``, where ``start`` is the offset in the global token stream.

        Filters on ``doc_id`` are pushed down to the page indexes, and unselected columns are pruned.
        """
        return self._placed(self._tokens())

    def metadata(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens`` without reading the token ids."""
        return self.documents().drop("token_ids")

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the range ``[start, end)`` of the global token stream as ``doc_id, start, token_ids``."""
        part_start = F.col("part_start")
        overlapping_parts = self._parts().filter(
            (part_start < end) & (part_start + F.col("part_tokens") > start)
        )
        first_part, last_part, low, high = overlapping_parts.agg(
            F.min("part"),
            F.max("part"),
            F.min_by(start - part_start - F.col("longest"), "part"),
            F.min(end - part_start),
        ).first()
        part, offset = F.col("part"), F.col("offset")
        candidates = self._tokens().filter(
            ((part > first_part) | ((part == first_part) & (offset > low)))
            & ((part < last_part) | ((part == last_part) & (offset < high)))
        )
        slice_start = F.greatest("start", F.lit(start))
        slice_length = (
            F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
        )
        ids = F.slice(
            "token_ids",
            (slice_start - F.col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        return (
            self._placed(candidates)
            .filter(slice_length > 0)
            .select("doc_id", slice_start.alias("start"), ids.alias("token_ids"))
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(self.tokens_folder)

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(_PARTS_SCHEMA).parquet(self.parts_folder)

    def _placed(self, tokens: DataFrame) -> DataFrame:
        parts = self._parts().select("part", "part_start")
        if parts.count() <= _MAX_BROADCAST_PARTS:
            parts = F.broadcast(parts)
        start = F.col("part_start") + F.col("offset")
        return tokens.join(parts, "part").select(
            "doc_id", start.alias("start"), "n_tokens", "token_ids"
        )


def _encode_token_rows(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[pa.RecordBatch]:
    """Encode a partition into token table rows. Texts are passed as one stream so the encoder is set up only once."""
    pending_batches: deque[pa.RecordBatch] = deque()

    def iter_texts() -> Iterator[pa.Array]:
        for batch in filter(len, batches):
            pending_batches.append(batch)
            yield batch["text"]

    base_offset = 0
    for encoded in filter(len, encoder.encode_batches(iter_texts())):
        batch = pending_batches.popleft()
        rows = batch[: len(encoded)]
        remaining = batch[len(encoded) :]
        if len(remaining):
            pending_batches.appendleft(remaining)
        ids, offsets = unpack_list_array(encoded)
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        columns = [
            rows["doc_id"],
            rows["part"],
            base_offset + offsets[:-1],
            np.diff(offsets),
            to_list_array(ids, offsets),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "part", "offset", "n_tokens", "token_ids"]
        )
        base_offset += len(ids)
