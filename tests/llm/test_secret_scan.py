"""All credentials in this file are fake test values."""

import hashlib
import random
import re

from clickweir.llm.queries import document_secrets
from clickweir.llm.secret_scan import (
    LINK_DISTANCE,
    RULES,
    SECRET,
    find_secrets,
    redact_secrets,
)
from tests.helpers import assert_rows, make_df, records
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    stored,
    with_extra_columns,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "madeUp+/" * 5
FAKE_HEX_TOKEN = "0123abcd" * 4


def strong_spans(text, group=2):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans_by_kind = {
        "assign": [
            m.span(group)
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 8
        ],
        "access": [
            m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
        ],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }
    return sorted(
        ((kind, *span) for kind, spans in spans_by_kind.items() for span in spans),
        key=lambda finding: finding[1],
    )


def brute_force_findings(text):
    candidates = [
        (rule, *match.span(1), len(re.findall(r"\n[ \t\r]*\n", text[: match.start(1)])))
        for rule in RULES
        for match in re.finditer(rule.pattern, text, re.A)
        if len(match[1]) >= rule.shortest
    ]
    for rule, start, end, paragraph in candidates:
        linked = any(
            (other_rule.role == SECRET) != (rule.role == SECRET)
            and other_paragraph == paragraph
            and max(start - other_end, other_start - end) <= LINK_DISTANCE
            for other_rule, other_start, other_end, other_paragraph in candidates
        )
        if rule.strong or linked:
            yield rule.kind, start, end, linked


def extract_finding_texts(spark, texts):
    findings = records(
        find_secrets(documents(spark, texts)).select("doc_id", "start", "end", "kind")
    )
    return [
        [
            (kind, text[start:end])
            for doc_id, start, end, kind in sorted(findings)
            if doc_id == i
        ]
        for i, text in enumerate(texts)
    ]


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        f"just {FAKE_SECRET_KEY} here": [],
        "user=ada host=db.example.org": [],
        "pwd=hunt3r pwd=other": [],
        "user=ada\n \npwd=hunt3r": [],
        f"{FAKE_ACCESS_KEY_ID} alone": [("access", FAKE_ACCESS_KEY_ID)],
        f"😀 {FAKE_ACCESS_KEY_ID} é {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        "user=ada\npwd=hunt3r": [("account", "ada"), ("password", "hunt3r")],
        "pg://ada:pw@db.example.org:5432/x": [
            ("url_account", "ada"),
            ("url_password", "pw"),
            ("url_host", "db.example.org:5432"),
        ],
        f"{FAKE_ACCESS_KEY_ID}{' ' * LINK_DISTANCE}{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        f"{FAKE_ACCESS_KEY_ID}{' ' * (LINK_DISTANCE + 1)}{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID)
        ],
        "token=token: swallowed": [],
        f'TOKEN" : "{FAKE_HEX_TOKEN}"': [
            ("assign", FAKE_HEX_TOKEN),
            ("hex", FAKE_HEX_TOKEN),
        ],
    }

    assert extract_finding_texts(spark, list(cases)) == list(cases.values())


def test_findings_in_random_texts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        FAKE_ACCESS_KEY_ID,
        FAKE_ACCESS_KEY_ID[:15],
        FAKE_SECRET_KEY,
        FAKE_HEX_TOKEN,
        FAKE_HEX_TOKEN[:31],
        "Api_Key=",
        "pwd: ",
        "user=",
        "host=",
        "https://",
        "ſecret=",
    ]
    fragments += [
        "a:b@",
        "short",
        "long.enough",
        " ",
        " ",
        "\n",
        "\n\n",
        "😀",
        "é" * 90,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(150)),
        f"{LONG_TEXT} {FAKE_HEX_TOKEN} login: ada",
    ]

    findings = find_secrets(documents(spark, texts))

    expected = [
        (doc_id, *finding)
        for doc_id, text in enumerate(texts)
        for finding in brute_force_findings(text or "")
    ]
    assert_rows(findings.select("doc_id", "kind", "start", "end", "linked"), expected)
    expected_strong = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in strong_spans(text or "")
    ]
    assert_rows(
        findings.filter("strong").select("doc_id", "kind", "start", "end"),
        expected_strong,
    )


def test_redaction_preserves_all_rows_and_columns(spark):
    text_with_secrets = f"😀 token={FAKE_HEX_TOKEN}\ufeff and {FAKE_ACCESS_KEY_ID}"
    rows = [
        (1, text_with_secrets, 0),
        (1, text_with_secrets, 0),
        (1, "same id, no secret", 5),
        (None, FAKE_HEX_TOKEN, None),
        (2, None, None),
        (3, "", 0),
    ]
    extra_columns = ("row", "spans", "owner", "text_hash", "start", "a.b")
    docs = with_extra_columns(
        make_df(spark, f"{DOCUMENTS_DDL}, n_chars bigint", rows), *extra_columns
    )

    redacted = redact_secrets(docs, mask="#")

    masked_row = (1, "😀 token=#\ufeff and #", 16)
    assert redacted.dtypes == docs.dtypes
    assert_rows(
        redacted,
        [
            (*row, *extra_columns)
            for row in (masked_row, masked_row, rows[2], (None, "#", 1), *rows[4:])
        ],
    )


def test_large_credential_dump_is_fully_redacted(spark):
    redacted = redact_secrets(
        documents(spark, ["user=ada pwd=hunt3r é\n" * 20_000]), mask="#"
    )

    assert_rows(redacted, [(0, "user=# pwd=# é\n" * 20_000)])


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(documents(spark, [])).count() == 0


def test_report_attributes_findings_per_row_with_duplicate_or_null_ids(spark, tmp_path):
    rows = [
        (1, FAKE_HEX_TOKEN),
        (1, FAKE_HEX_TOKEN),
        (1, FAKE_ACCESS_KEY_ID),
        (1, "clean"),
        (None, f"é {FAKE_HEX_TOKEN}"),
        (None, None),
    ]
    make_df(spark, DOCUMENTS_DDL, rows).write.parquet(f"{tmp_path}/documents.parquet")

    report = document_secrets(spark, str(tmp_path)).select("doc_id", "n_hex", "spans")

    duplicate_id_rows = [
        (1, 1, "hex:0:32"),
        (1, 1, "hex:0:32"),
        (1, 0, "access:0:20"),
        (1, 0, ""),
    ]
    assert_rows(report, [*duplicate_id_rows, (None, 1, "hex:2:34"), (None, 0, "")])


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    make_df(
        spark, DOCUMENTS_DDL, [(1, f'😀 Token = "{FAKE_HEX_TOKEN}" user=ada')]
    ).write.parquet(f"{tmp_path}/documents.parquet")

    report = document_secrets(spark, str(tmp_path)).select("base_sha256", "spans")

    expected_strong = "assign:2:43,hex:11:43"
    assert_rows(
        report,
        [
            (
                hashlib.sha256(expected_strong.encode()).hexdigest(),
                f"{expected_strong},account:50:53",
            )
        ],
    )


def test_document_secrets_report_matches_reference(spark, medium_tables):
    def build_expected_row(doc_id, text):
        spans = strong_spans(text or "", group=0)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    report = document_secrets(spark, medium_tables)

    expected = [
        build_expected_row(*doc)
        for doc in stored(medium_tables, "documents", "doc_id", "text")
    ]
    assert_rows(report.select(report.columns[:5]), expected)
    assert any(sum(row[1:4]) for row in expected)
