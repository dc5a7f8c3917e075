"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UTF32_BOM = b"\x00\x00\xfe\xff"


def to_valid_utf8(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 bytes in ``text`` with the replacement character, and nulls with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open range ``[start, end)`` of zero-based code point offsets."""
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each of the sorted, disjoint ``spans`` with ``replacement``. Text without spans is returned unchanged."""

    # Fixed-width UTF-32 allows constant-time indexing; UTF-8 would need a scan from the start for each offset.
    def replace_in_utf32(utf32: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(_UTF32_BOM),
                    F.substring(utf32, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        ends = F.array_append(spans["start"], (F.length(utf32) / 4).cast("long"))
        return F.array_join(F.zip_with(starts, ends, decode_slice), replacement)

    return F.when(
        F.size(spans) > 0,
        let(F.encode(to_valid_utf8(text), "UTF-32"), replace_in_utf32),
    ).otherwise(text)
