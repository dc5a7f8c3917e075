"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source table directory. It consumes the
previous stage's full output, and all but the last preserve the input columns. Null text is treated as empty, duplicate
rows are kept or dropped together, and empty input produces empty output.

Stages that run Python share workers, so they lower the session's Arrow batch size unless it is already set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweir.llm.arrays import configure_small_batches
from clickweir.llm.decontamination import decontaminate
from clickweir.llm.jaccard import JaccardJoin
from clickweir.llm.queries import piece_encodings, fit_model_from_stored_labels
from clickweir.llm.scratch import ScratchWorkspace
from clickweir.llm.secret_scan import redact_secrets
from clickweir.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by a quality classifier trained on the ``labels`` table."""
    configure_small_batches(spark)
    return fit_model_from_stored_labels(spark, docs, sf_dir).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the smallest id in each cluster."""
    configure_small_batches(spark)
    return JaccardJoin(docs).drop_near_duplicates()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with passages from the ``benchmark`` table."""
    configure_small_batches(spark)
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` to match. No documents are dropped."""
    return redact_secrets(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, its token count, and hashes of the ids and the decoded text."""
    configure_small_batches(spark)
    return piece_encodings(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    workspace = ScratchWorkspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = workspace.store(stage(spark, docs, sf_dir))
        workspace.release(previous_docs)
    return docs
