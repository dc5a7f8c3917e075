"""Parse raw CSV lines to get the field counts and positions that Spark's CSV reader does not expose."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a field and its trailing comma. Captures the text inside enclosing quotes, or else everything up to the comma.
_FIELD_PATTERN = r'(?:"(?=[^"]*",))?((?<=")[^"]*|[^,]*)"?,'
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def is_blank(line: Column | str) -> Column:
    return F.trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes. Unquoted lines, the common case, skip regex extraction."""
    quoted_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quoted_split).otherwise(F.split(line, ","))


def field_at(fields: Column, position: Column | int) -> Column:
    """Return the field at a zero-based position, or null if it is empty or out of range."""
    field = F.get(fields, position)
    return F.when(field != "", field)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer. Return null for anything else, such as ``12.5`` or `` 7``."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
