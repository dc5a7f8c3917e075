from pyspark.sql import functions as F

from clickweir.llm.license_rules import RULES, SENTENCE_PATTERNS, LicenseRule
from clickweir.llm.license_scan import scan_licenses
from clickweir.llm.queries import document_licenses
from tests.helpers import assert_rows, make_df, records
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    uses_python_udf,
    stored,
    with_extra_columns,
)

# Abridged public license notices with fictional copyright holders.
BSD_HEAD = """/* Copyright (c) 2021 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NO_ENDORSEMENT = """ * 3. Neither the name of the holder nor those of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = (
    ' * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".\n'
)
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in it without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies of the Software."""
GPL = """# This program is free software; you can redistribute it and/or modify it under the terms of the
# GNU General Public License as published by the Free Software Foundation; either version 2 of the
# License, or (at your option) any later version."""

ONE_LINE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def scan_texts(spark, texts, column, **options):
    rows = sorted(
        records(
            scan_licenses(documents(spark, texts), **options).select("doc_id", column)
        )
    )
    return [value for _, value in rows]


def test_detects_licenses_by_sentence_sequence(spark):
    cases = ONE_LINE_NOTICES | {
        BSD_HEAD
        + BSD_SOURCE
        + BSD_BINARY
        + BSD_NO_ENDORSEMENT
        + BSD_DISCLAIMER: "BSD-3-Clause",
        BSD_HEAD + BSD_SOURCE + BSD_BINARY + BSD_DISCLAIMER: "BSD-2-Clause",
        BSD_HEAD
        + BSD_BINARY
        + BSD_SOURCE
        + BSD_DISCLAIMER: "LicenseRef-All-Rights-Reserved",
        BSD_HEAD
        + BSD_SOURCE
        + "Pay us first. "
        + BSD_BINARY
        + BSD_DISCLAIMER: "LicenseRef-All-Rights-Reserved",
        MIT: "MIT",
        MIT.partition("\n\n")[0]: "",
        GPL: "GPL-2.0-or-later",
        "RELEASED   UNDER\nthe mit licence": "MIT",
        "// SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1-or-later",
        "Available under GPLv3+": "GPL-3.0-or-later",
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
        "Under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence.": "CC-BY-NC-SA-3.0",
        "© 2020 Example. All rights reserved. Released under the MIT License.": "MIT",
        "This is not released under the MIT License.": "",
        "The logo is not licensed for reuse. The code is released under the MIT License.": "MIT",
        "This is not in the public domain. All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "She studied at MIT and has a driving licence.": "",
    }

    assert scan_texts(spark, cases, F.array_join("licenses", ",")) == list(
        cases.values()
    )


def test_reports_unknown_sentences_and_most_restrictive_category(spark):
    text = "Hello. Released under the MIT License. One. Two. Ask for permission. Licensed under CC BY-NC 4.0. Bye."

    assert scan_texts(
        spark, [text], F.struct("sentence_ids", "licenses", "license_category")
    ) == [
        {
            "sentence_ids": ["UnderMit", "Prose", "Unknown", "CC-BY-NC-4.0"],
            "licenses": ["CC-BY-NC-4.0", "MIT"],
            "license_category": "non_commercial",
        }
    ]


def test_earlier_rule_takes_precedence_on_overlapping_sentences(spark):
    sentences = {"A": "license a", "B": "license b"}
    rule_ab = LicenseRule("Both", "permissive", "A B")
    rule_b = LicenseRule("One", "copyleft", "B")
    texts = ["License A. License B."]

    assert scan_texts(
        spark, texts, "licenses", rules=[rule_ab, rule_b], sentences=sentences
    ) == [["Both"]]
    assert scan_texts(
        spark, texts, "licenses", rules=[rule_b, rule_ab], sentences=sentences
    ) == [["One"]]


def test_rules_reference_only_defined_sentence_patterns():
    steps = (step.removesuffix("?") for rule in RULES for step in rule.sequence.split())

    assert {
        name for step in steps for name in step.split("|")
    } <= SENTENCE_PATTERNS.keys()


def test_scan_preserves_edge_case_rows_without_shuffle(spark):
    oversized_text = (
        f"{LONG_TEXT}. " + "So. " * 50_000 + "Released under the MIT License."
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, oversized_text), (None, oversized_text)]

    result = scan_licenses(
        with_extra_columns(
            make_df(spark, DOCUMENTS_DDL, rows), "licenses", "sentence_ids", "name"
        )
    )

    assert "Exchange" not in get_executed_plan(result)
    assert not uses_python_udf(result)
    assert_rows(
        result.select("doc_id", "name", F.size("licenses"), "license_category"),
        [
            (
                (doc_id, "name", 1, "permissive")
                if doc_id is None
                else (doc_id, "name", 0, None)
            )
            for doc_id, _ in rows
        ],
    )
    assert scan_licenses(documents(spark, [])).count() == 0


def test_document_licenses_report_detects_notices_in_stored_documents(
    spark, medium_tables
):
    expected = [
        (
            doc_id,
            ",".join(
                sorted(
                    license_id
                    for notice, license_id in ONE_LINE_NOTICES.items()
                    if notice in (text or "")
                )
            ),
        )
        for doc_id, text in stored(medium_tables, "documents", "doc_id", "text")
    ]

    assert_rows(
        document_licenses(spark, medium_tables).select("doc_id", "licenses"), expected
    )
    assert any(licenses for _, licenses in expected)
