"""Convert a chat event log into training texts with loss masks, using only DataFrame operations.

Events have the columns ``conv_id, turn, message_id, seq, kind, role, text``. ``turn`` is the message's position in the
conversation, and ``seq`` is the event's sequence number in the log. The event kinds are:

- ``message``, ``edit`` and ``regenerate`` overwrite the message text;
- ``delta`` appends to the text;
- ``delete`` removes the message until a later event sets its text again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.llm.columns import span, to_valid_utf8
from clickweir.operators.hot_keys import (
    HOT_KEY_ROWS,
    apply_with_skew_split,
    with_group_totals,
)

MESSAGE, EDIT, REGENERATE, DELTA, DELETE = EVENT_KINDS = (
    "message",
    "edit",
    "regenerate",
    "delta",
    "delete",
)

# Conversations are split into parts of this many turns to distribute very long ones across tasks and rows.
TURNS_PER_PART = 256

_MESSAGE_KEY_COLUMNS = ["conv_id", "part", "turn", "message_id"]


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit chat turns. ``roles`` maps each role to its opening and closing markers.

    Unlisted roles use the three markers in ``other`` to delimit the role name and text. To prevent text from being
    parsed as a turn, it is escaped by doubling backslashes and inserting one after each marker's opening bracket.
    """

    begin: str
    roles: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]

    def __post_init__(self):
        # This format ensures that concatenating text with a marker cannot accidentally form another marker.
        if invalid_markers := [
            marker
            for marker in self.markers
            if not re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", marker)
        ]:
            raise ValueError(
                f"a marker must be a name in one pair of brackets: {invalid_markers}"
            )
        openers = [
            self.begin,
            self.other[0],
            *(opener for opener, _ in self.roles.values()),
        ]
        if len(set(openers)) < len(openers):
            raise ValueError("every role needs an opening marker of its own")

    @property
    def markers(self) -> list[str]:
        return [
            self.begin,
            *self.other,
            *(marker for pair in self.roles.values() for marker in pair),
        ]

    def escape(self, text: Column) -> Column:
        backslash_escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.regexp_replace(
            backslash_escaped,
            rf"(?=[<\[])(?={_build_marker_pattern(self.markers)})(.)",
            r"$1\\",
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def opener(self, role: Column) -> Column:
        fallback_opener = F.concat(
            F.lit(self.other[0]), self.escape(role), F.lit(self.other[1])
        )
        return F.coalesce(
            *(F.when(role == name, opener) for name, (opener, _) in self.roles.items()),
            fallback_opener,
        )

    def closer(self, role: Column) -> Column:
        role_cases = (
            F.when(role == name, closer) for name, (_, closer) in self.roles.items()
        )
        return F.coalesce(*role_cases, F.lit(self.other[2]))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``(role, text)`` structs, one per turn."""
        openers, closers = zip(*self.roles.values(), self.other[::2])
        pattern = F.lit(
            f"(?s)({_build_marker_pattern(openers)})(.*?)(?:{_build_marker_pattern(closers)})"
        )

        def parse_turn(opener: Column, body: Column) -> Column:
            role_cases = (
                F.when(opener == marker, role)
                for role, (marker, _) in self.roles.items()
            )
            role = F.coalesce(
                *role_cases, self.unescape(F.substring_index(body, self.other[1], 1))
            )
            return F.struct(
                role.alias("role"),
                self.unescape(F.substring_index(body, self.other[1], -1)).alias("text"),
            )

        return F.zip_with(
            *(F.regexp_extract_all(formatted, pattern, group) for group in (1, 2)),
            parse_turn,
        )

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Concatenate the text covered by the loss mask's ``spans`` and unescape it."""
        segments = F.transform(
            spans,
            lambda s: F.substring(formatted, s["start"] + 1, s["end"] - s["start"]),
        )
        return self.unescape(F.array_join(segments, ""))


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("[SYSTEM]", "[/SYSTEM]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    },
    other=("[ROLE]", "[TEXT]", "[/ROLE]"),
)


def rebuild_messages(
    events: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    hot_events: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Replay the event log and return each message's final state: ``conv_id, part, turn, message_id, role, text``.

    Events may be in any order. They are deduplicated, and those with a null or unknown kind are dropped. Ties on
    ``seq`` are broken by kind (deltas last), then role and text; a null ``seq`` sorts first. Each message takes its
    last non-null role, defaulting to an empty string. Null text is treated as empty; null IDs and turns are valid keys.

    Skewed conversations with at least ``hot_events`` events, such as from a client stuck in a retry loop, first have
    duplicate and superseded events removed across many tasks. Their parts are then aggregated separately.
    """
    valid_events = (
        events.filter(F.col("kind").isin(*EVENT_KINDS))
        .withColumn("part", F.floor(F.col("turn") / turns_per_part))
        .select(
            *_MESSAGE_KEY_COLUMNS, "seq", "kind", "role", to_valid_utf8().alias("text")
        )
    )
    compacted_events = apply_with_skew_split(
        valid_events,
        ["conv_id"],
        lambda df, is_hot: _compact_events(df) if is_hot else df,
        hot_events,
    )
    # Without hot keys, partition by conversation only so that downstream per-conversation steps avoid a shuffle.
    partition_keys = (
        ["conv_id"] if compacted_events is valid_events else ["conv_id", "part"]
    )

    is_delta = F.col("kind") == DELTA
    message_window = Window.partitionBy(*_MESSAGE_KEY_COLUMNS).orderBy(
        "seq", is_delta, "kind", "role", "text"
    )
    unbounded_window = message_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ordered_fragments = F.sort_array(F.collect_list(F.struct("step", "text")))["text"]
    return (
        compacted_events.repartition(*partition_keys)
        .distinct()
        .withColumns(
            {
                "step": F.row_number().over(message_window),
                "discarded": F.count_if(~is_delta).over(message_window)
                < F.count_if(~is_delta).over(unbounded_window),
                "final_role": F.last("role", ignorenulls=True).over(unbounded_window),
            }
        )
        .filter(~F.col("discarded"))
        .groupBy(*_MESSAGE_KEY_COLUMNS, to_valid_utf8("final_role").alias("role"))
        .agg(
            F.array_join(ordered_fragments, "").alias("text"),
            F.bool_or(F.col("kind") == DELETE).alias("deleted"),
        )
        .filter(~F.col("deleted"))
        .drop("deleted")
    )


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    roles_to_train: Iterable[str] = ("assistant",),
) -> DataFrame:
    """Render one training text per conversation part: ``conv_id, part, formatted, loss_spans``.

    Messages are ordered by turn (nulls last), then role and text. ``loss_spans`` holds the character ranges in
    ``formatted`` of messages from ``roles_to_train``, excluding markers. No shuffle is needed after ``rebuild_messages``.
    """
    role = F.col("role")
    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    rendered_turn = F.concat(template.opener(role), "escaped", template.closer(role))
    text_end = F.col("turn_end") - F.length(template.closer(role))
    turn_end = F.sum(F.length("written")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    ) + len(template.begin)
    ordered_turns = F.sort_array(F.collect_list(F.struct("turn_end", "written")))[
        "written"
    ]
    loss_span = F.when(
        role.isin(*roles_to_train), span(text_end - F.length("escaped"), text_end)
    )
    return (
        messages.select(
            "conv_id",
            "part",
            "turn",
            to_valid_utf8("role").alias("role"),
            to_valid_utf8().alias("text"),
        )
        .withColumn("escaped", template.escape(F.col("text")))
        .withColumn("written", rendered_turn)
        .withColumn("turn_end", turn_end)
        .groupBy("conv_id", "part")
        .agg(
            F.concat(F.lit(template.begin), F.array_join(ordered_turns, "")).alias(
                "formatted"
            ),
            F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
        )
    )


def _compact_events(events: DataFrame) -> DataFrame:
    """Remove duplicate and superseded events.

    Keeps each message's events from its latest non-delta event onward, plus its latest event with a non-null role.
    """
    # Wrap seq in a struct so that null compares as the smallest value.
    seq_key = F.struct("seq")
    last_reset_seq = F.max(F.when(F.col("kind") != DELTA, seq_key)).alias("last_set")
    last_role_seq = F.max(F.when(F.col("role").isNotNull(), seq_key)).alias(
        "last_named"
    )
    keyed_events = events.distinct().withColumn(
        "message", F.struct(*_MESSAGE_KEY_COLUMNS)
    )
    return (
        with_group_totals(keyed_events, ["message"], last_reset_seq, last_role_seq)
        .filter(
            F.isnull("last_set")
            | (seq_key >= F.col("last_set"))
            | (seq_key == F.col("last_named"))
        )
        .select(*events.columns)
    )


def _build_marker_pattern(markers: Iterable[str]) -> str:
    return "|".join(map(re.escape, markers))
