"""Tokenize documents and split them into chunks that fit in a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from wardcast.llm.arrays import Ragged, concat_ranges
from wardcast.llm.words import WordCache, build_byte_mask
from wardcast.llm.workers import prepare_workers, slices, split_batches

PIECES_SCHEMA = "piece int, start long, length long, ids binary"

# Control characters, space, and the UTF-8 lead bytes of non-ASCII whitespace.
_WHITESPACE_LEAD_BYTES = build_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_SLICE_BYTES = 4 << 20
_ENCODE_BYTES = 1 << 12


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) with a byte-level BPE tokenizer, appending ``eos_id`` to each.

    Only documents longer than ``capacity`` tokens are split: the first chunk holds the remainder and the rest are full.
    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Null or empty text yields just the EOS token. Each row is treated as a separate
    document regardless of its id. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    spark = documents.sparkSession
    prepare_workers(spark)
    broadcast_definition = spark.sparkContext.broadcast(
        _read_byte_level_definition(tokenizer_path)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordCache(
            partial(_encode_words, *_load_tokenizer(broadcast_definition.value))
        )
        for batch in split_batches(batches, _SLICE_BYTES):
            token_ids = _encode_texts(batch["text"], encode, eos_id)
            chunk_counts = -(-token_ids.lengths // capacity)
            chunks = Ragged.of_lengths(concat_ranges(0, chunk_counts), chunk_counts)
            ends = (
                token_ids.lengths[chunks.rows]
                - (chunk_counts[chunks.rows] - 1 - chunks.values) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(chunks.rows),
                    "piece": chunks.values.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": Ragged.of_lengths(
                        token_ids.values, ends - starts
                    ).to_binary(),
                }
            )

    sanitized_docs = documents.select("doc_id", make_valid_utf8("text").alias("text"))
    return sanitized_docs.mapInArrow(
        tokenize_batches,
        StructType([sanitized_docs.schema[0], *StructType.fromDDL(PIECES_SCHEMA)]),
    )


def _read_byte_level_definition(path: str) -> str:
    """Read the tokenizer's JSON definition and validate that it is compatible with word-by-word encoding."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    modifies_input = (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or config["truncation"]
        or config["padding"]
    )
    spans_words = any(
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in config["added_tokens"]
    )
    if not splits_words or modifies_input or spans_words:
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return definition


def _load_tokenizer(definition: str) -> tuple[Tokenizer, np.ndarray]:
    """Return the tokenizer and the byte width of each token, indexed by token id."""
    tokenizer = Tokenizer.from_str(definition)
    widths = np.array(
        [
            len(tokenizer.id_to_token(token_id) or "")
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        widths[token_id] = len(added_token.content.encode())
    return tokenizer, widths


def _encode_texts(texts: pa.Array, encode: WordCache, eos_id: int) -> Ragged:
    """Tokenize texts, encoding each distinct word once. Safe because a space before a word always starts a new token."""
    text_bytes = Ragged.of_bytes(texts)
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    spaces = np.flatnonzero(text_bytes.values[:-1] == ord(" "))
    is_boundary[spaces[~_WHITESPACE_LEAD_BYTES[text_bytes.values[spaces + 1]]]] = True
    is_boundary[text_bytes.offsets[1:] - 1] = False
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_tokens = Ragged.of_lists(
        encode(Ragged(text_bytes.values, boundaries).to_binary())
    )
    offsets = word_tokens.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
    return Ragged.of_lengths(
        np.insert(word_tokens.values, offsets[1:], eos_id).astype("<u4"),
        np.diff(offsets) + 1,
    )


def _encode_words(
    tokenizer: Tokenizer, widths: np.ndarray, words: pa.BinaryArray
) -> pa.ListArray:
    """Return each word's token ids. Space-prefixed words are encoded in batches, then split using token byte widths."""
    word_bytes = Ragged.of_bytes(words)
    starts = word_bytes.offsets[:-1]
    joins_previous = (word_bytes.values[starts] == ord(" ")) & (word_bytes.lengths > 1)
    joins_previous &= ~_WHITESPACE_LEAD_BYTES[
        word_bytes.values.take(starts + 1, mode="clip")
    ]
    joins_previous[
        [word_slice.start for word_slice in slices(words, _ENCODE_BYTES)]
    ] = False
    segments = (
        Ragged(
            word_bytes.values,
            np.append(starts[~joins_previous], len(word_bytes.values)),
        )
        .to_binary()
        .cast(pa.string())
    )
    encoded = (
        tokenizer.encode(segment, add_special_tokens=False).ids
        for segment in segments.to_pylist()
    )
    token_ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
    return Ragged(
        token_ids,
        np.searchsorted(np.cumsum(widths[token_ids]), word_bytes.offsets, side="right"),
    ).to_lists()
