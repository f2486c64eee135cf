"""Build training text from a chat event log: partition by conversation, sort by sequence, replay and render.

Each event has a ``conv_id``, ``turn``, sequence number ``seq``, ``kind``, ``role`` and ``text``. The kinds are:

- ``message`` creates a message with its initial or complete text,
- ``delta`` appends streamed text to the turn's latest message,
- ``edit`` replaces that message's text,
- ``regenerate`` resets the message to the event's text, which later deltas append to,
- ``delete`` removes the message.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import attrgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardcast.llm.chat_template import Message, render
from wardcast.llm.workers import prepare_workers, split_batches

EVENT_KINDS = ("message", "regenerate", "edit", "delta", "delete")
PARTS_SCHEMA = "part long, n_turns long, formatted string, loss_spans array<struct<start: long, end: long>>"

_PARTS_PER_BATCH = 64


class Event(NamedTuple):
    conv_id: Any
    part: int | None
    turn: int | None
    seq: int | None
    kind: str
    role: str
    text: str


def to_message_events(conversations_df: DataFrame) -> DataFrame:
    """Convert completed turns (conv_id, turn, role, text) to an event log with one ``message`` event per row."""
    return conversations_df.select(
        "conv_id",
        "turn",
        lit(None).cast("long").alias("seq"),
        lit("message").alias("kind"),
        "role",
        "text",
    )


def format_conversations(
    events_df: DataFrame, trained_role: str = "assistant", turns_per_part: int = 64
) -> DataFrame:
    """Replay an event log and render the final messages, returning ``conv_id`` and the ``PARTS_SCHEMA`` columns.

    Each row covers ``turns_per_part`` turn numbers of one conversation, so long conversations are spread across tasks.
    Concatenating the parts in order gives the full text. ``loss_spans`` are code point offsets within the part.

    Null roles and texts become empty strings, and events with a null ``conv_id`` form one conversation. Null turns come
    last, in a null part, and null sequence numbers sort first. Ties are broken by kind, role and text. Identical events
    are deduplicated only if they have a sequence number. Unknown event kinds and extra columns are ignored.
    """
    prepare_workers(events_df.sparkSession)
    cleaned_df = events_df.where(col("kind").isin(*EVENT_KINDS)).select(
        "conv_id",
        floor(col("turn") / turns_per_part).alias("part"),
        "turn",
        "seq",
        "kind",
        *(
            coalesce(make_valid_utf8(name), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    schema = StructType([cleaned_df.schema[0], *StructType.fromDDL(PARTS_SCHEMA)])
    row_type = pa.struct(to_arrow_schema(schema))

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        sorted_events = (
            event
            for batch in split_batches(batches)
            for event in map(Event, *batch.to_pydict().values())
        )
        for key, part_events in groupby(sorted_events, attrgetter("conv_id", "part")):
            messages = [
                message
                for _, turn_events in groupby(part_events, attrgetter("turn"))
                for message in replay_events(turn_events)
            ]
            yield *key, len(messages), *render(messages, trained_role)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(render_parts(batches), _PARTS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    sort_keys = [
        "conv_id",
        "part",
        "turn",
        "seq",
        array_position(lit(list(EVENT_KINDS)), col("kind")),
        "role",
        "text",
    ]
    return (
        cleaned_df.repartition("conv_id", "part")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(format_partition, schema)
    )


def replay_events(events: Iterable[Event]) -> list[Message]:
    """Apply one turn's sorted events and return the final messages.

    An update with no preceding ``message`` event creates the message. Deltas that arrive after a delete are dropped.
    """
    drafts: list[tuple[str, list[str]]] = []
    previous, is_deleted = None, False
    for event in events:
        is_duplicate = event == previous and event.seq is not None
        previous = event
        if is_duplicate or (is_deleted and event.kind in ("delta", "delete")):
            continue
        if event.kind == "delete":
            drafts = drafts[:-1]
        elif event.kind == "message" or is_deleted or not drafts:
            drafts.append((event.role, [event.text]))
        elif event.kind == "delta":
            drafts[-1][1].append(event.text)
        else:
            drafts[-1] = (event.role or drafts[-1][0], [event.text])
        is_deleted = event.kind == "delete"
    return [Message(role, "".join(chunks)) for role, chunks in drafts]
