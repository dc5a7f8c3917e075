"""CSV and Parquet file readers with schema enforcement."""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.streaming import DataStreamReader

from clickweir import storage
from clickweir.functions.csv_fields import field_at, parse_integer, split_fields
from clickweir.functions.evaluation import evaluate_once
from clickweir.schemas import (
    EVENT_FIELDS,
    EVENT_HEADER,
    EVENT_SCHEMA,
    SchemaError,
    require_columns,
)

Reader = DataFrameReader | DataStreamReader

SOURCE_FORMATS = ("csv", "parquet")

# By default, a file stream silently skips files over a week older than its newest file, such as restored files.
_UNLIMITED_FILE_AGE = "36500d"


def event_stream(
    spark: SparkSession,
    source: str,
    source_format: str = "csv",
    files_per_batch: int | None = None,
    fields: Sequence[str] = EVENT_FIELDS,
    check_headers: bool = False,
) -> DataFrame:
    """Stream the event files under ``source``, selecting ``fields`` (all six event fields by default).

    Each micro-batch reads up to ``files_per_batch`` new files, oldest first; None means no limit. CSV fields are
    mapped by position after one header line. Empty, missing or malformed fields become null and the row is kept.
    With ``check_headers``, a CSV file with a non-standard header fails its micro-batch.
    Parquet files are validated against ``fields`` as described in ``parquet_stream``.
    """
    reader = _stream_reader(spark, files_per_batch).option(
        "enforceSchema", not check_headers
    )
    return _load_events(
        spark, reader, _as_stream_path(spark, source), source_format, fields
    )


def read_events(
    spark: SparkSession, source: str, source_format: str = "csv"
) -> DataFrame:
    """Read the same rows as ``event_stream`` into a batch DataFrame."""
    return _load_events(
        spark,
        spark.read.option("recursiveFileLookup", True),
        source,
        source_format,
        EVENT_FIELDS,
    )


def parquet_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``source``, selecting the columns in ``schema``.

    A missing column or incompatible type causes an error that names the file. For the first file, this call raises a
    SchemaError; any other invalid file fails its micro-batch, which is not committed.
    """
    return _load_parquet(
        spark,
        _stream_reader(spark, files_per_batch),
        _as_stream_path(spark, source),
        schema,
    )


def file_name_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream one row per file under ``source``, with its ``path`` and its URI as ``source_file``."""
    reader = _stream_reader(spark, files_per_batch).format("binaryFile")
    files_df = reader.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    ).load(source)
    return files_df.select("path", F.col("_metadata.file_path").alias("source_file"))


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def _as_stream_path(spark: SparkSession, source: str) -> str:
    """Convert a single file path to a glob matching only that file, since file streams require a folder or glob."""
    if not storage.is_file(spark, source):
        return source
    folder, separator, name = source.rpartition("/")
    return f"{folder}{separator}{{{name}}}"


def _load_events(
    spark: SparkSession,
    reader: Reader,
    source: str,
    source_format: str,
    fields: Sequence[str],
) -> DataFrame:
    if source_format not in SOURCE_FORMATS:
        raise ValueError(
            f"source_format must be one of {SOURCE_FORMATS}, not {source_format!r}"
        )
    if source_format == "parquet":
        return _load_parquet(
            spark, reader, source, StructType([EVENT_SCHEMA[name] for name in fields])
        )
    # Use Spark's CSV reader only to skip headers. It fails on lines with too many fields, so give it a separator
    # that cannot occur within a line, then split the lines with the same rules used for archived lines.
    line_schema = StructType([StructField(EVENT_HEADER, StringType())])
    lines_df = reader.schema(line_schema).csv(source, header=True, sep="\r", quote="")
    split_df = lines_df.select(evaluate_once(split_fields(lines_df[0])).alias("fields"))
    events_df = split_df.select(
        *(
            field_at(split_df["fields"], i).alias(name)
            for i, name in enumerate(EVENT_FIELDS)
        )
    )
    return events_df.withColumn(
        "session_duration", parse_integer(F.col("session_duration"))
    ).select(*fields)


def _load_parquet(
    spark: SparkSession, reader: Reader, source: str, expected: StructType
) -> DataFrame:
    actual = _first_file_schema(spark, source, expected)
    df = _read_required_columns(
        reader, source, [actual[name] for name in expected.names]
    )
    # Keep event_time as a timestamp if it is stored as one, to avoid casting it to a string and parsing it again.
    target_types = {
        name: (actual if name == "event_time" else expected)[name].dataType
        for name in expected.names
    }
    return df.select(
        *(
            F.col(name).cast(data_type).alias(name)
            for name, data_type in target_types.items()
        )
    )


def _first_file_schema(
    spark: SparkSession, source: str, expected: StructType
) -> StructType:
    """Return the validated schema of the first Parquet file under ``source``, or ``expected`` if there is none yet."""
    try:
        source_df = spark.read.option("recursiveFileLookup", True).parquet(source)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return expected
        raise
    try:
        require_columns(source_df.schema, expected)
    except SchemaError as error:
        raise SchemaError(f"{min(source_df.inputFiles())}: {error}") from None
    return source_df.schema


def _read_required_columns(
    reader: Reader, source: str, fields: list[StructField]
) -> DataFrame:
    """Read ``fields``, failing if any file is missing one. Spark already fails on type mismatches.

    Spark fills a missing column with its default value, so each column gets a sentinel default not found in the data.
    Validation therefore runs in the scan tasks, regardless of the storage system or sink.
    """
    read_schema, error_exprs = StructType(), []
    for field in fields:
        data_type = (
            LongType() if isinstance(field.dataType, IntegralType) else field.dataType
        )
        sentinel = _random_sentinel_literal(data_type)
        read_schema.add(field.name, data_type, metadata={"EXISTS_DEFAULT": sentinel})
        error_exprs.append(
            F.when(F.col(field.name) == F.expr(sentinel), f": {field.name} is missing")
        )
    first_error = F.coalesce(*error_exprs)
    assertion = F.assert_true(
        first_error.isNull(), F.concat("_metadata.file_path", first_error)
    )
    return reader.schema(read_schema).parquet(source).filter(assertion.isNull())


def _random_sentinel_literal(data_type: DataType) -> str:
    """Generate a random SQL literal of ``data_type``. If it collides with real data, the next run uses a new value."""
    nonce = secrets.randbits(63)
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return f"{data_type.typeName()} '{dt.datetime(5000, 1, 1) + dt.timedelta(microseconds=nonce >> 6)}'"
    return {"string": f"'absent {nonce}'", "long": f"{nonce}L"}.get(
        data_type.typeName(), "NULL"
    )
