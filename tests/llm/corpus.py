"""Helpers for building small test corpora and reading the stored corpus as tuples."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df, records

DOCUMENTS_DDL = "doc_id bigint, text string"

# Synthetic edge cases for tokenization, counting and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Twice the same",
    "Twice the same",
    "  leading, and trailing  ",
    "tabs\tand\r\nlines\n\n\nand     runs   of spaces",
    "ÉCOLE école İstanbul ß ǅ é \u00a0no\u00a0 break\u2003 \u3000wide \x85 next",
    "😀 astral 𝔘𝔫𝔦 🧑\u200d🚀 \U0010ffff",
    "\ufeffmarked \x00 nul \x1c\x1f � ▁ a▁▁b",
    "漢字と仮名には空白がない。" * 40,
    "it's we'll I'd 'quoted' 12345 3.14 <s> </s> <unk> <0x41>  <|endoftext|> x<|endoftext|>",
    "a" * 3000 + " " * 700 + "ab" * 900,
]


def random_text(num_words: int, seed: int, vocab_size: int = 5000) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


LONG_TEXT = random_text(300_000, seed=0)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, DOCUMENTS_DDL, enumerate(texts))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, with the name as its value."""
    return df.withColumns({name: F.lit(name) for name in names})


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return records(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right, *_ in edges:
        min_root, max_root = sorted((find_root(left), find_root(right)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        keyword in get_executed_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
