"""Licence detection by sentence matching, using only DataFrame operations and no shuffle.

Each text is split into sentences. Those containing legal keywords are normalised and mapped to known sentence ids,
and ordered rules then match id sequences to licences. See German, Manabe and Inoue, "A
sentence-matching method for automatic license identification of source code files" (2010).
"""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.evaluation import evaluate_once
from clickweir.llm.columns import let, to_valid_utf8
from clickweir.llm.license_rules import (
    CATEGORIES,
    LEGAL_WORDS,
    RULES,
    SENTENCE_PATTERNS,
    NORMALISATION_RULES,
    LicenseRule,
)

PROSE, UNKNOWN = "Prose", "Unknown"

# Notices are line-wrapped, so a single newline is not a sentence boundary. Neither is the dot in "v.", "Inc." or "1.".
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\bv\.|\binc\.|\bltd\.|\n[\s*#/]{0,12}[0-9]\.)\s+|\n[\x20\t\r*#/]*\n"
)


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    legal_words: Sequence[str] = LEGAL_WORDS,
) -> DataFrame:
    """Detect licences and return every row of ``docs`` with three added columns.

    - ``sentence_ids``: the ids of the text's legal sentences, in order. ``Unknown`` marks an unrecognised legal
      sentence, and ``Prose`` marks non-legal sentences between them.
    - ``licenses``: the sorted SPDX identifiers of the detected licences, excluding any negated in the same sentence.
    - ``license_category``: the most restrictive of their categories, or null if no licence was detected.

    Null or empty text yields no sentences and no licences.
    """
    sentence_ids = let(
        F.lower(to_valid_utf8()),
        lambda text: _classify_sentences(text, sentences, legal_words),
    )
    category_exprs = (
        F.when(F.arrays_overlap("licenses", F.lit(license_names)), category)
        for category in reversed(CATEGORIES)
        if (
            license_names := [
                rule.license for rule in rules if rule.category == category
            ]
        )
    )
    return (
        docs.withColumn("sentence_ids", evaluate_once(sentence_ids))
        .withColumn(
            "licenses", evaluate_once(_match_licenses(F.col("sentence_ids"), rules))
        )
        .withColumn("license_category", F.coalesce(*category_exprs))
    )


def normalise_sentence(sentence: Column) -> Column:
    """Normalise a lowercased sentence's punctuation and spelling, leaving one space between words and at each end."""
    padded = F.concat(F.lit(" "), sentence, F.lit(" "))
    return reduce(
        lambda text, rule: F.regexp_replace(text, *rule), NORMALISATION_RULES, padded
    )


def _classify_sentences(
    text: Column, sentences: Mapping[str, str], legal_words: Sequence[str]
) -> Column:
    def contains_legal_word(segment: Column) -> Column:
        return reduce(operator.or_, (segment.contains(word) for word in legal_words))

    def match_sentence_ids(sentence: Column) -> Column:
        """Return all matching ids by position, since one sentence, such as a list of conditions, can match several."""
        matches = (
            F.struct(
                F.regexp_instr(sentence, F.lit(f" (?:{pattern}) ")).alias("at"),
                F.lit(name).alias("name"),
            )
            for name, pattern in sentences.items()
        )
        matched_ids = F.sort_array(
            F.filter(F.array(*matches), lambda match: match["at"] > 0)
        )["name"]
        # A trailing Denial has no known target. Append Unknown so that it does not negate the next sentence.
        joined_ids = F.regexp_replace(
            F.array_join(matched_ids, " "), "Denial$", f"Denial {UNKNOWN}"
        )
        return F.regexp_replace(joined_ids, "^$", UNKNOWN)

    def classify(sentence: Column) -> Column:
        return F.when(
            contains_legal_word(sentence),
            let(normalise_sentence(sentence), match_sentence_ids),
        ).when(sentence.rlike(r"\p{L}"), PROSE)

    sequence = F.when(
        contains_legal_word(text),
        F.array_join(F.transform(F.split(text, _SENTENCE_END_PATTERN), classify), " "),
    )
    collapsed = F.regexp_replace(
        F.regexp_replace(sequence, f"{PROSE}(?: {PROSE})++", PROSE),
        f"^{PROSE}|{PROSE}$",
        "",
    )
    return F.regexp_extract_all(F.coalesce(collapsed, F.lit("")), F.lit(r"\S+"), 0)


def _match_licenses(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Serialise the ids as ``<A><B>``, replace each rule's matches with ``[licence]``, and extract the licences."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    sequence = F.regexp_replace(sequence, "<Denial><[^>]*>", "<Denial>")
    for rule in rules:
        sequence = F.regexp_replace(
            sequence,
            "".join(map(_step_to_regex, rule.sequence.split())),
            f"[{rule.license}]",
        )
    licenses = F.sort_array(
        F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[(.*?)\]"), 1))
    )
    return F.when(F.size(sentence_ids) > 0, licenses).otherwise(sentence_ids)


def _step_to_regex(step: str) -> str:
    alternatives = "|".join(map(re.escape, step.removesuffix("?").split("|")))
    return f"(?:<(?:{alternatives})>)" + "?" * step.endswith("?")
