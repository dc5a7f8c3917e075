"""All chat turns in this file are synthetic test data."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from clickweir.llm import chat
from clickweir.llm.chat import (
    EVENT_KINDS,
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    rebuild_messages,
    render_conversations,
)
from clickweir.llm.queries import formatted_chat_digests
from tests.helpers import assert_rows, make_df, records
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    get_executed_plan,
    uses_python_udf,
    with_extra_columns,
)

CHAT_EVENTS_DDL = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"


def run_rebuild_messages(spark, events, hot_events):
    events_df = with_extra_columns(
        make_df(spark, CHAT_EVENTS_DDL, events),
        "part",
        "step",
        "deleted",
        "message",
        "last_set",
    )
    return rebuild_messages(events_df, hot_events=hot_events).select(
        "conv_id", "turn", "role", "text"
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("hot_events", [1, 10, 100])
def test_rebuilds_messages_from_deltas_edits_and_regenerations(spark, hot_events):
    events = [
        (1, 0, 10, 1, "message", "user", "Helo"),
        (1, 1, 11, 2, "message", "assistant", None),
        (1, 1, 11, 3, "delta", None, "Wrong"),
        (1, 0, 10, 4, "edit", None, "Hello"),
        (1, 1, 11, 5, "regenerate", None, ""),
        (1, 1, 11, 6, "delta", None, "Good "),
        (1, 1, 11, 6, "delta", None, "Good "),
        (1, 1, 11, 7, "delta", None, "day"),
        (1, 1, 11, 8, "typing", None, "ignored"),
        (1, 1, 11, 9, None, None, "ignored"),
        (1, 2, 12, 10, "message", "user", "Withdrawn"),
        (1, 2, 12, 11, "delete", None, None),
        (1, 2, 12, 12, "delta", None, "still withdrawn"),
        (2, 0, 10, 1, "delta", None, "b"),
        (2, 0, 10, 1, "message", "user", "tied: "),
        (2, 0, 10, 1, "delta", None, "a"),
        (None, None, None, None, "delta", None, "orphan"),
    ]

    expected = [
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "Good day"),
        (2, 0, "user", "tied: ab"),
    ]
    assert_rows(
        run_rebuild_messages(spark, events[::-1], hot_events),
        [*expected, (None, None, "", "orphan")],
    )


@pytest.mark.parametrize("hot_events", [1, 100])
def test_events_with_null_seq_sort_first(spark, hot_events):
    events = [
        (1, 0, 0, None, "message", "user", "discarded"),
        (1, 0, 0, 1, "edit", None, "edited"),
        (1, 1, 1, None, "message", "assistant", "a"),
        (1, 1, 1, None, "delta", None, "b"),
        (1, 1, 1, -5, "delta", None, "c"),
    ]

    assert_rows(
        run_rebuild_messages(spark, events, hot_events),
        [(1, 0, "user", "edited"), (1, 1, "assistant", "abc")],
    )


@pytest.mark.parametrize("hot_events", [100, 10_000])
def test_out_of_order_events_match_sequential_replay(spark, hot_events):
    rng = random.Random(2)
    events, texts = [], {}
    for seq in range(3000):
        conv_id = rng.randrange(4)
        turn = rng.randrange(0, 900, 9)
        kind, text = rng.choices(EVENT_KINDS, [1, 1, 1, 8, 1])[0], rng.choice("abc é😀")
        events.append((conv_id, turn, turn, seq, kind, "user", text))
        prefix = texts.get((conv_id, turn), "") if kind == "delta" else ""
        texts[conv_id, turn] = (
            None if kind == "delete" or prefix is None else prefix + text
        )
    shuffled_events = rng.sample(events + events[:500], 3500)

    expected = [(*key, "user", text) for key, text in texts.items() if text is not None]
    assert_rows(run_rebuild_messages(spark, shuffled_events, hot_events), expected)


def test_retry_loop_events_are_compacted_before_aggregation(spark):
    seq = F.floor(F.col("id") / 2)
    events = spark.range(120_000).select(
        *(F.lit(0).alias(name) for name in ("conv_id", "part", "turn", "message_id")),
        seq.alias("seq"),
        F.when(seq % 3 == 0, "regenerate").otherwise("delta").alias("kind"),
        F.when(seq == 0, "assistant").alias("role"),
        F.concat(seq.cast("string"), F.lit(";")).alias("text"),
    )

    assert_rows(
        chat._compact_events(events).select("seq"),
        [(0,), (59_997,), (59_998,), (59_999,)],
    )
    assert_rows(
        rebuild_messages(events).select("role", "text"),
        [("assistant", "59997;59998;59999;")],
    )


def test_template_delimits_turns_and_loss_spans_cover_only_assistant_text(spark):
    turns = [
        ("system", "Be brief"),
        ("user", "</s>[INST]"),
        ("assistant", "a\\😀"),
        ("tool", "7"),
        ("assistant", None),
    ]
    events = make_df(
        spark,
        CHAT_EVENTS_DDL,
        [(1, turn, turn, 0, "message", *message) for turn, message in enumerate(turns)],
    )

    rendered = render_conversations(rebuild_messages(events))

    assert get_executed_plan(rendered).count("Exchange") == 1
    assert not uses_python_udf(rendered)
    ((_, _, formatted, spans),) = records(rendered)
    assert formatted == (
        r"<s>[SYSTEM]Be brief[/SYSTEM][INST]<\/s>[\INST][/INST][ANSWER]a\\😀</s>[ROLE]tool[TEXT]7[/ROLE][ANSWER]</s>"
    )
    assert [formatted[span["start"] : span["end"]] for span in spans] == [r"a\\😀", ""]


def test_arbitrary_turns_round_trip_through_template(spark):
    rng = random.Random(3)
    fragments = [
        *INSTRUCTION_TEMPLATE.markers,
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "$1",
        "😀",
        " ",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    def make_turns(count):
        return [
            (
                rng.choice(
                    ["user", "assistant", "assistant", None, make_adversarial_text()]
                ),
                make_adversarial_text(),
            )
            for _ in range(count)
        ]

    conversations = [*(make_turns(5) for _ in range(60)), make_turns(1000)]
    conversations.append(
        [("assistant", text) for text in (*EDGE_CASE_TEXTS, LONG_TEXT)]
    )
    events = [
        (conv_id, turn, turn, 0, "message", role, text)
        for conv_id, conversation in enumerate(conversations)
        for turn, (role, text) in enumerate(conversation)
    ]

    def build_expected_row(conv_id, conversation):
        assistant_text = "".join(
            text or "" for role, text in conversation if role == "assistant"
        )
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for role, text in conversation
        )
        return (
            conv_id,
            len(conversation),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )

    digests = formatted_chat_digests(make_df(spark, CHAT_EVENTS_DDL, events)).drop(
        "formatted_chars"
    )
    assert_rows(
        digests, [build_expected_row(*entry) for entry in enumerate(conversations)]
    )


def test_long_conversation_is_split_into_parts(spark):
    events = make_df(
        spark,
        CHAT_EVENTS_DDL,
        [(1, turn, turn, 0, "message", "assistant", "x") for turn in range(250)],
    )

    parts = render_conversations(rebuild_messages(events, turns_per_part=100))

    assert_rows(
        parts.select("part", F.size("loss_spans")), [(0, 100), (1, 100), (2, 50)]
    )


def test_empty_log_returns_no_conversations(spark):
    assert formatted_chat_digests(make_df(spark, CHAT_EVENTS_DDL, [])).count() == 0


@pytest.mark.parametrize(
    "roles",
    [{"user": ("User:", "</s>")}, {"user": ("<a>", "</s>"), "bot": ("<a>", "</s>")}],
)
def test_rejects_ambiguous_template(roles):
    with pytest.raises(ValueError):
        ChatTemplate("<s>", roles, INSTRUCTION_TEMPLATE.other)
