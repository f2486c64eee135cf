"""Match multiple glob patterns at once with a bit-parallel Shift-And automaton (Baeza-Yates and Gonnet, 1992).

Patterns match whole UTF-8 strings. ``**`` matches any text, ``*`` matches any text without a slash, ``?`` matches one
character other than a slash, and a backslash escapes the next character.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from wardcast.llm.arrays import Ragged
from wardcast.llm.words import build_byte_mask

_TOKEN = re.compile(rb"\\?[^*?\\]|\\.|\*+|.", re.DOTALL)
_EMPTY_BYTE_CLASS = build_byte_mask(b"")
_NOT_SLASH = ~build_byte_mask(b"/")
_UTF8_CONTINUATION = build_byte_mask(bytes(range(0x80, 0xC0)))
_STATE_WORDS = 1 << 18


def escape(literal: str) -> str:
    return re.sub(r"[*?\\]", r"\\\g<0>", literal)


class GlobSet:
    """Glob patterns compiled into one automaton, with their states packed contiguously into 64-bit words.

    ``_enter`` holds the per-byte masks for advancing from the previous state, and ``_stay`` those for self-loops, which
    implement ``*``. No byte advances into a pattern's initial state, so bits never carry over between patterns.
    """

    def __init__(self, patterns: Sequence[str]):
        advance_masks = []
        loop_masks = []
        initial_states = []
        for pattern in patterns:
            initial_states.append(len(advance_masks))
            advance_masks.append(_EMPTY_BYTE_CLASS)
            loop_masks.append(_EMPTY_BYTE_CLASS)
            for token in _TOKEN.findall(pattern.encode()):
                if token.startswith(b"*"):
                    loop_masks[-1] = _NOT_SLASH if token == b"*" else ~_EMPTY_BYTE_CLASS
                else:
                    advance_masks.append(
                        _NOT_SLASH & ~_UTF8_CONTINUATION
                        if token == b"?"
                        else np.arange(256) == token[-1]
                    )
                    loop_masks.append(
                        _UTF8_CONTINUATION if token == b"?" else _EMPTY_BYTE_CLASS
                    )
        states = np.arange((len(advance_masks) // 64 + 1) * 64)
        padding = [_EMPTY_BYTE_CLASS] * (len(states) - len(advance_masks))
        self._enter = _pack_bits(np.stack(advance_masks + padding, axis=1))
        self._stay = _pack_bits(np.stack(loop_masks + padding, axis=1))
        self._initial = _pack_bits(np.isin(states, initial_states))
        self._final = _pack_bits(
            np.isin(states + 1, [*initial_states[1:], len(advance_masks)])
        )
        self._firsts = np.array(initial_states)

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1. Nulls are treated as empty strings."""
        batch_size = max(_STATE_WORDS // len(self._initial), 1)
        results = [
            self._run(Ragged.of_bytes(texts[start : start + batch_size]))
            for start in range(0, len(texts), batch_size)
        ]
        return np.concatenate([np.empty(0, np.int64), *results])

    def _run(self, texts: Ragged) -> np.ndarray:
        """Run the automaton on all texts in lockstep, sorted longest first so unfinished texts are the leading rows."""
        order = np.argsort(-texts.lengths)
        starts = texts.offsets[order]
        state = np.tile(self._initial, (len(texts), 1))
        for position, num_active in enumerate(
            len(texts) - np.cumsum(np.bincount(texts.lengths))[:-1]
        ):
            active = state[:num_active]
            byte = texts.values[starts[:num_active] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            state[:num_active] = shifted & self._enter[byte] | active & self._stay[byte]
        accepted = state[np.argsort(order)] & self._final
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(texts)), word_index]
        lowest_state = 64 * word_index + np.bitwise_count(~bits & bits - 1)
        return np.where(
            bits != 0, np.searchsorted(self._firsts, lowest_state, side="right") - 1, -1
        )


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=-1, bitorder="little").view("<u8")
