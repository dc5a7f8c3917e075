"""Detect credentials in text by linking nearby components, using only DataFrame operations.

A credential has up to three components: an identifier, a secret and an endpoint. A strong candidate, such as a cloud
access key, is always reported. A weak candidate, such as a short password or a host name, is reported only if a
complementary component is nearby in the same paragraph. Secrets complement identifiers and endpoints, and vice versa.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.llm.columns import replace_spans, span
from clickweir.llm.scratch import ScratchWorkspace

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
LINK_DISTANCE = 200


class SecretRule(NamedTuple):
    """A detection rule. ``pattern`` has one capture group, which holds the candidate and must end the match.

    Matches are leftmost and non-overlapping. Candidates under ``shortest`` characters are dropped after matching.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    shortest: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?"
_BASE64_PATTERN = "[A-Za-z0-9+/]"

RULES = (
    SecretRule(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        True,
        shortest=8,
    ),
    SecretRule("access", IDENTIFIER, r"(AKIA[A-Z0-9]{12,})", True),
    SecretRule("hex", SECRET, r"([0-9a-f]{32,})", True),
    SecretRule(
        "password",
        SECRET,
        rf"""(?i:p(?:assword|asswd|wd)){_ASSIGNMENT_PATTERN}(?![A-Za-z0-9+/_.=-]{{8}})([^\s"',;]{{4,}})""",
    ),
    SecretRule("url_password", SECRET, r"://[^\s/:@]{1,256}:([^\s/@]{1,256})(?=@)"),
    SecretRule(
        "key",
        SECRET,
        rf"(?<!{_BASE64_PATTERN})(?={_BASE64_PATTERN}{{40}}(?!{_BASE64_PATTERN}))(?=[a-z0-9+/]++[A-Z])({_BASE64_PATTERN}{{40}})",
    ),
    SecretRule("session_access", IDENTIFIER, r"(ASIA[A-Z0-9]{16})"),
    SecretRule(
        "account",
        IDENTIFIER,
        rf"(?i:user(?:_?name|[_ ]?id)?|login|client_?id|account_?name){_ASSIGNMENT_PATTERN}([\w.@-]{{2,}})",
    ),
    SecretRule("url_account", IDENTIFIER, r"://([^\s/:@]{1,256})(?=:[^\s/@]{1,256}@)"),
    SecretRule("url_host", ENDPOINT, rf"://(?:[^\s/@]{{1,513}}@)?({_HOST_PATTERN})"),
    SecretRule(
        "host",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?![a-z]+://)({_HOST_PATTERN})",
    ),
)

_PARAGRAPH_BREAK = SecretRule("paragraph_break", "", r"(\n[\x20\t\r]*\n)")

# The text hash distinguishes rows with the same doc_id.
_TEXT_KEY_COLUMNS = ["doc_id", "text_hash"]


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    link_distance: int = LINK_DISTANCE,
) -> DataFrame:
    """Return one row per finding: ``doc_id, text_hash, kind, role, start, end, strong, linked, match_start``.

    Offsets are in code points, zero-based and end-exclusive. The full match, including a prefix such as ``token=``,
    spans ``match_start`` to ``end``. A finding is ``linked`` if a complementary component is within ``link_distance``
    characters with no blank line in between. Null and empty texts have no findings, and findings from duplicate rows
    are deduplicated. Only candidates are shuffled, never the text itself.
    """
    candidates = ScratchWorkspace(docs.sparkSession, "secrets").store(
        _candidates(docs, rules)
    )
    key_columns = [*_TEXT_KEY_COLUMNS, "kind", "start"]
    linked_keys = (
        _find_linked_parts(candidates, link_distance)
        .select(F.struct(*key_columns).alias("linked_part"))
        .distinct()
    )
    is_linked = F.col("linked_part").isNotNull()
    return (
        candidates.join(
            linked_keys, F.struct(*key_columns) == F.col("linked_part"), "left"
        )
        .filter(F.col("strong") | is_linked)
        .select(
            *_TEXT_KEY_COLUMNS,
            "kind",
            "role",
            "start",
            "end",
            "strong",
            is_linked.alias("linked"),
            "match_start",
        )
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    link_distance: int = LINK_DISTANCE,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each finding in ``docs`` with ``mask``. Adjacent or overlapping findings share one mask.

    Rows without findings are returned unchanged. For redacted rows, ``n_chars`` is recomputed if the column exists.
    """
    merged_spans = _merge_spans(find_secrets(docs, rules, link_distance))
    spans = ScratchWorkspace(docs.sparkSession, "redactions").store_for_join(
        merged_spans, entries=F.size("spans")
    )
    join_condition = F.col("row.doc_id").eqNullSafe(F.col("owner")) & (
        F.xxhash64("row.text") == F.col("text_hash")
    )
    redacted_text = replace_spans(F.col("row.text"), F.col("spans"), mask)
    redacted_row = F.col("row").withField("text", redacted_text)
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length(redacted_text).cast(docs.schema["n_chars"].dataType)
        )
    joined = docs.select(F.struct("*").alias("row")).join(spans, join_condition, "left")
    return joined.select(
        F.inline(
            F.array(F.when(F.isnull("spans"), F.col("row")).otherwise(redacted_row))
        )
    )


def _candidates(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Extract candidates with their offsets and paragraph index, skipping texts that cannot produce a finding."""
    text = F.col("text")
    may_have_findings = reduce(
        operator.or_,
        (text.rlike(r.pattern) for r in rules if r.strong or r.role == SECRET),
    )
    matches = (
        docs.filter(may_have_findings)
        .select(
            "doc_id",
            F.xxhash64(text).alias("text_hash"),
            F.inline(
                F.concat(
                    *(_find_matches(text, rule) for rule in (*rules, _PARAGRAPH_BREAK))
                )
            ),
        )
        .distinct()
        .repartition(*_TEXT_KEY_COLUMNS)
    )
    is_break = F.col("kind") == _PARAGRAPH_BREAK.kind
    return (
        matches.withColumn(
            "end",
            F.sum("advance").over(
                Window.partitionBy(*_TEXT_KEY_COLUMNS, "kind").orderBy("number")
            ),
        )
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .withColumn(
            "scope",
            F.count_if(is_break).over(
                Window.partitionBy(*_TEXT_KEY_COLUMNS).orderBy("start")
            ),
        )
        .filter(~is_break & F.col("long_enough"))
        .select(
            *_TEXT_KEY_COLUMNS,
            "scope",
            "kind",
            "role",
            "strong",
            "match_start",
            "start",
            "end",
        )
    )


def _find_matches(text: Column, rule: SecretRule) -> Column:
    """Return an array of the rule's matches. ``advance`` is a match's end offset relative to the previous match's end."""
    pattern = F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, 1).alias("candidate"),
    )
    return F.transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        lambda segment, index: F.struct(
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.role).alias("role"),
            F.lit(rule.strong).alias("strong"),
            index.alias("number"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("advance"),
            F.length(segment["match"]).alias("match_length"),
            F.length(segment["candidate"]).alias("length"),
            (F.length(segment["candidate"]) >= rule.shortest).alias("long_enough"),
        ),
    )


def _find_linked_parts(candidates: DataFrame, distance: int) -> DataFrame:
    """Return candidates with a complementary component nearby. A binned range join keeps the cost linear."""
    bin_width = max(distance, 64)

    def explode_bins(padding: int, side: Column) -> DataFrame:
        bins = F.sequence(
            F.floor((F.col("start") - padding) / bin_width),
            F.floor((F.col("end") + padding) / bin_width),
        )
        join_key = F.struct(*_TEXT_KEY_COLUMNS, "scope", "bin", side.alias("side"))
        return candidates.withColumn("bin", F.explode(bins)).withColumn(
            "meeting", join_key
        )

    is_secret = F.col("role") == SECRET
    search_ranges = explode_bins(distance, ~is_secret).select(
        F.col("meeting").alias("reached"),
        (F.col("start") - distance).alias("reach_start"),
        (F.col("end") + distance).alias("reach_end"),
    )
    overlaps = (F.col("start") <= F.col("reach_end")) & (
        F.col("end") >= F.col("reach_start")
    )
    return explode_bins(0, is_secret).join(
        search_ranges, (F.col("meeting") == F.col("reached")) & overlaps, "left_semi"
    )


def _merge_spans(findings: DataFrame) -> DataFrame:
    """Merge each text's findings into sorted, disjoint ``spans``, with ``doc_id`` aliased as ``owner``."""
    window = Window.partitionBy(*_TEXT_KEY_COLUMNS).orderBy("start", "end", "kind")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        findings.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("island", F.count_if("after_gap").over(window))
        .groupBy(*_TEXT_KEY_COLUMNS, "island")
        .agg(span(F.min("start"), F.max("end")).alias("span"))
        .groupBy(F.col("doc_id").alias("owner"), "text_hash")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
