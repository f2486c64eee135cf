r"""Render and losslessly parse the chat template: ``### role: text</turn>`` plus a newline for each turn.

Escaping prevents message text from injecting a turn. A backslash is inserted before every backslash, each ``#`` in a
run of three or more, and the slash in ``</turn>``. Colons in roles are also escaped.
"""

import re
from collections.abc import Iterable
from typing import NamedTuple

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

_CONTROL_SEQUENCE = re.compile(r"\\|###+|</turn>")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN_HEADER = re.compile(rf"{TURN_START}((?:[^\\:]|\\.)*+){ROLE_END}", re.DOTALL)


class Message(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    return _CONTROL_SEQUENCE.sub(
        lambda match: re.sub(r"[\\#/]", r"\\\g<0>", match[0]), text
    )


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(
    messages: Iterable[Message], trained_role: str = "assistant"
) -> tuple[str, list[tuple[int, int]]]:
    """Return the formatted turns and the loss mask: a half-open code point span for each ``trained_role`` text."""
    turns, loss_spans, offset = [], [], 0
    for role, text in messages:
        header = TURN_START + escape(role).replace(":", r"\:") + ROLE_END
        body = escape(text)
        if role == trained_role:
            loss_spans.append((offset + len(header), offset + len(header) + len(body)))
        turns.append(header + body + TURN_END)
        offset += len(turns[-1])
    return "".join(turns), loss_spans


def parse(formatted: str) -> list[Message]:
    """Parse text produced by ``render`` back into the original messages."""
    *turns, remainder = formatted.split(TURN_END)
    headers = [_TURN_HEADER.match(turn) for turn in turns]
    if remainder or not all(headers):
        raise ValueError("the text does not follow the chat template")
    return [
        Message(unescape(header[1]), unescape(header.string[header.end() :]))
        for header in headers
    ]
