"""Reports that apply the operators to stored tables. Each report is a function of ``(spark, data_dir)``.

Long outputs, such as token ids, are reported as digests so that runs are easy to compare.
"""

from __future__ import annotations

import itertools
import os
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.llm import secret_scan, sharding
from clickweir.llm.arrays import unpack_list_array, map_batches, configure_small_batches
from clickweir.llm.byte_bpe import TokenizerFile
from clickweir.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    rebuild_messages,
    render_conversations,
)
from clickweir.llm.decontamination import find_contamination
from clickweir.llm.embedding_dedup import find_near_duplicate_vectors
from clickweir.llm.jaccard import JaccardJoin
from clickweir.llm.license_scan import scan_licenses
from clickweir.llm.quality import ACCEPT_THRESHOLD, QualityModel, fit_quality_model
from clickweir.llm.sentence_pieces import SentencePieceModel
from clickweir.llm.token_files import TokenFiles
from clickweir.sources.tables import read_table
from clickweir.workspace import Workspace

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
NUM_SHARDS = 64


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's findings as ``kind:start:end``, with counts and a digest of the strong findings.

    A strong finding spans its rule's full match, so an assignment starts at its keyword. Each row gets the findings
    for its own text, even if its id is null or duplicated.
    """
    docs = read_table(spark, data_dir, "documents")
    strong_kinds = [rule.kind for rule in secret_scan.RULES if rule.strong]
    rank = F.array_position(
        F.lit([rule.kind for rule in secret_scan.RULES]), F.col("kind")
    )
    start = F.when(F.col("strong"), F.col("match_start")).otherwise(F.col("start"))
    span_str = F.concat_ws(":", "kind", start, "end")
    finding = F.struct(
        start.alias("start"),
        rank.alias("rank"),
        "kind",
        "strong",
        "linked",
        span_str.alias("written"),
    )
    sorted_findings = F.sort_array(F.collect_list(finding)).alias("findings")
    join_key = F.struct("doc_id", "text_hash").alias("owner")
    doc_keys = docs.withColumn("text_hash", F.xxhash64("text")).select(
        "doc_id", join_key
    )
    findings_by_doc = (
        secret_scan.find_secrets(docs).groupBy(join_key).agg(sorted_findings)
    )
    findings = F.coalesce("findings", F.array())

    def count_occurrences(values: Column, target: object) -> Column:
        return F.size(F.filter(values, lambda x: x == target)).cast("long")

    return doc_keys.join(findings_by_doc, "owner", "left").select(
        "doc_id",
        *(
            count_occurrences(findings["kind"], kind).alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        _list_digest(F.filter(findings, lambda x: x["strong"])["written"]).alias(
            "base_sha256"
        ),
        F.array_join(findings["written"], ",").alias("spans"),
        count_occurrences(findings["strong"], False).alias("n_weak"),
        count_occurrences(findings["linked"], True).alias("n_linked"),
    )


def formatted_chat_digests(
    events: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Format a chat log, then extract and hash each conversation's turns and loss-span text from the output.

    Partial digests cannot be combined, so unlike the formatting step, this aggregates each conversation into one row.
    """
    formatted = F.col("formatted")
    turns = F.col("turns")
    masked = F.col("masked")
    part = F.struct(
        F.isnull("part").alias("comes_last"), "part", "formatted", "loss_spans"
    )
    serialised_turns = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    masked_parts = F.transform(
        "parts", lambda x: template.masked_text(x["formatted"], x["loss_spans"])
    )
    return (
        render_conversations(rebuild_messages(events), template)
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(part)).alias("parts"))
        .withColumns(
            {
                "formatted": F.array_join("parts.formatted", ""),
                "masked": F.array_join(masked_parts, ""),
            }
        )
        .withColumn("turns", template.parse(formatted))
        .select(
            "conv_id",
            F.size(turns).cast("long").alias("n_turns"),
            F.sha2(F.array_join(serialised_turns, ""), 256).alias("turns_sha256"),
            F.length(masked).cast("long").alias("loss_chars"),
            F.sha2(masked, 256).alias("loss_sha256"),
            F.length(formatted).cast("long").alias("formatted_chars"),
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to token files, then read back each document's location, length and checksum."""
    configure_small_batches(spark)
    token_files = TokenFiles(spark, Workspace(spark, "tokens").root)
    tokenizer = TokenizerFile(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    stored_docs = token_files.write(
        read_table(spark, data_dir, "documents"), tokenizer, END_OF_DOCUMENT_ID
    ).documents()
    return stored_docs.withColumn(
        "ids_crc32", map_batches(F.col("token_ids"), _compute_checksums, "long")
    ).drop("token_ids")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 shards, then read back each document's slot, shard and text checksum."""
    output_dir = Workspace(spark, "shards").path("documents")
    stored_docs = sharding.write_shards(
        read_table(spark, data_dir, "documents"),
        output_dir,
        sharding.make_shard_names(NUM_SHARDS),
    )
    return stored_docs.select(
        "doc_id", "slot", "shard", F.crc32("text").alias("text_crc32")
    )


def fit_model_from_stored_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the quality classifier on the stored labels, holding out a quarter of them for evaluation."""
    return fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, and whether it is in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_model_from_stored_labels(spark, docs, data_dir).score()
    scored_docs = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= ACCEPT_THRESHOLD).cast("int")
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), words=4, threshold=0.85
    ).groups()


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group within its label, at cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, most restrictive licence category and sentence ids."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "license_category",
        F.array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return piece_encodings(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def piece_encodings(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each row with SentencePiece and return ``doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids``."""
    model = SentencePieceModel(resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    return docs.select("doc_id", model.round_trip("text").alias("coded")).select(
        "doc_id",
        F.size("coded.token_ids").cast("long").alias("n_tokens"),
        _list_digest(F.col("coded.token_ids")).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.token_ids",
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _list_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)


def _compute_checksums(batches: Iterable[pa.ListArray]) -> Iterator[pa.Array]:
    """Compute the CRC-32 of each list, with its values encoded as little-endian 32-bit integers."""
    for batch in batches:
        ids, offsets = unpack_list_array(batch)
        ids = ids.astype("<i4", copy=False)
        yield pa.array(
            [zlib.crc32(ids[start:end]) for start, end in itertools.pairwise(offsets)],
            pa.int64(),
        )
