"""Tests for chat formatting. All conversations defined here are synthetic."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_df_with_conflicting_columns
from tests.support import read_rows
from wardcast.llm.chat import format_conversations, to_message_events
from wardcast.llm.chat_template import Message, parse, render, unescape

EVENTS_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*"\\#:/ \n🙂", "### ", "</turn>", "</turn>\n", "<", "turn>"])
).map("".join)


def parse_conversations(parts_df):
    conversations = {}
    for part in sorted(
        parts_df.collect(), key=lambda row: (row.part is None, row.part)
    ):
        assert part.n_turns == len(parse(part.formatted))
        conversations.setdefault(part.conv_id, []).extend(parse(part.formatted))
    return conversations


@given(
    st.lists(
        st.builds(Message, ADVERSARIAL_TEXTS | st.just("assistant"), ADVERSARIAL_TEXTS)
    )
)
@settings(database=None, deadline=None)
def test_template_round_trips_and_masks_only_assistant_messages(messages):
    formatted, spans = render(messages)
    assert parse(formatted) == messages
    assert formatted.count("###") == formatted.count("</turn>") == len(messages)
    masked = [unescape(formatted[start:end]) for start, end in spans]
    assert masked == [text for role, text in messages if role == "assistant"]


def test_parse_rejects_malformed_text():
    with pytest.raises(ValueError, match="template"):
        parse("### user: cut off")


def test_reconstructs_final_messages_from_out_of_order_events(spark):
    event_log = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", ""),
        (1, "delta", None, "Wrong"),
        (0, "edit", None, "Hello"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Ha"),
        (1, "delta", None, "Ha"),
        (1, "typing", None, "..."),
        (2, "message", "user", "Oops"),
        (2, "delete", None, None),
        (2, "delta", None, "late"),
        (3, "delta", "user", "No opening event"),
    ]
    events = [
        (conv_id, turn, seq, *rest)
        for conv_id in (1, None)
        for seq, (turn, *rest) in enumerate(event_log)
    ] * 2
    Random(11).shuffle(events)
    expected = [("user", "Hello"), ("assistant", "HaHa"), ("user", "No opening event")]
    assert parse_conversations(
        format_conversations(
            create_df_with_conflicting_columns(spark, events, EVENTS_SCHEMA)
        )
    ) == {1: expected, None: expected}


def test_reconstructs_streamed_and_edited_conversations(spark, small_data):
    rng, events, expected = Random(13), [], {}
    for row in sorted(
        read_rows(small_data, "conversations"), key=lambda row: row["turn"]
    ):
        role, text = row["role"], row["text"] or ""
        event_log = [("message", role, "a discarded"), ("delta", None, " draft")]
        if role == "assistant":
            event_log += [
                ("regenerate", None, None),
                *(("delta", None, text[i : i + 7]) for i in range(0, len(text), 7)),
            ]
        else:
            event_log.append(("edit", None, text))
        events += [
            (row["conv_id"], row["turn"], seq, *event)
            for seq, event in enumerate(event_log, len(events))
        ]
        expected.setdefault(row["conv_id"], []).append((role, text))
    events += rng.sample(events, len(events) // 4)
    rng.shuffle(events)
    assert (
        parse_conversations(
            format_conversations(
                create_df_with_conflicting_columns(spark, events, EVENTS_SCHEMA),
                turns_per_part=2,
            )
        )
        == expected
    )


def test_converts_every_turn_row_to_a_message(spark):
    turns = [
        (-1, "user", None),
        (0, None, "a"),
        (0, "user", "a"),
        (0, "user", "a"),
        (0, "user", "b" * 300_000),
    ]
    turns += [(turn, "assistant", str(turn)) for turn in range(1, 1000)] + [
        (None, "user", "last")
    ]
    turns_df = create_df_with_conflicting_columns(
        spark,
        [(1, *turn) for turn in reversed(turns)],
        "conv_id long, turn long, role string, text string",
    )
    parts_df = format_conversations(to_message_events(turns_df))
    assert parse_conversations(parts_df) == {
        1: [(role or "", text or "") for _, role, text in turns]
    }
    assert parts_df.count() == 18


def test_empty_event_log_returns_no_rows(spark):
    assert (
        format_conversations(
            create_df_with_conflicting_columns(spark, [], EVENTS_SCHEMA)
        ).count()
        == 0
    )
