from bisect import bisect_left, insort
from itertools import groupby
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    create_df_with_conflicting_columns,
)
from wardcast.llm.packing import assemble_sequences, pack_best_fit
from wardcast.llm.tokens import tokenize_and_split, resolve_tokenizer_path


def sequential_best_fit(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        i = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (remaining_capacities.pop(i) if i < len(remaining_capacities) else capacity)
            - length,
        )
    return len(remaining_capacities)


def pack_and_validate(spark, lengths, capacity):
    """Return the piece lengths per packed sequence, asserting each row is placed once with no gaps or overflow."""
    rows = pack_best_fit(
        create_df_with_conflicting_columns(
            spark, enumerate(lengths), "doc_id long, length long"
        ),
        capacity,
    ).collect()
    assert sorted((row.doc_id, row.length, row.id) for row in rows) == [
        (*row, "clash") for row in enumerate(lengths)
    ]
    sequences = []
    for _, pieces in groupby(
        sorted(rows, key=lambda row: (row.sequence_id, row.offset)),
        lambda row: row.sequence_id,
    ):
        sequences.append([])
        for piece in pieces:
            assert piece.offset == sum(sequences[-1]) <= capacity - piece.length
            sequences[-1].append(piece.length)
    return sorted(sequences)


LENGTH_DISTRIBUTIONS = {
    "long tail": lambda rng: int(rng.lognormvariate(6.3, 1)) % 2048 + 1,
    "uniform": lambda rng: rng.randint(1, 2048),
    "short": lambda rng: rng.randint(1, 40),
    "one size": lambda rng: 700,
}


@pytest.mark.parametrize("shape", LENGTH_DISTRIBUTIONS)
def test_packing_efficiency_is_close_to_sequential_best_fit_decreasing(spark, shape):
    rng = Random(7)
    lengths = [LENGTH_DISTRIBUTIONS[shape](rng) for _ in range(3000)]
    assert (
        len(pack_and_validate(spark, lengths, 2048))
        <= 1.01 * sequential_best_fit(lengths, 2048) + 1
    )


def test_assigns_ranked_pieces_to_successive_bins_starting_at_best_fit(spark):
    assert pack_and_validate(spark, [90, 70, 65, 55, 30, 29], 100) == [
        [55],
        [65, 29],
        [70, 30],
        [90],
    ]


def test_edge_case_lengths(spark):
    assert pack_and_validate(spark, [], 8) == []
    lengths_df = create_df_with_conflicting_columns(
        spark, [(None, 4), (None, 4), (1, None), (2, 0)], "doc_id long, length long"
    )
    actual = (
        pack_best_fit(lengths_df, 8).select("doc_id", "sequence_id", "offset").collect()
    )
    assert sorted(map(tuple, actual), key=str) == [
        (1, None, None),
        (2, None, None),
        (None, 0, 0),
        (None, 0, 4),
    ]
    with pytest.raises(ValueError, match="longer than 3"):
        pack_best_fit(lengths_df, 3)


def test_piece_token_ids_match_reference_tokenizer(spark):
    rng = Random(8)
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    symbols = [
        *"    \n\t\x1f\x85\u00a0\u2003\u3000aé中🙂1.",
        "'s",
        "'",
        "the",
        "<|endoftext|>",
        "©",
        "—",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000),
        " a" * 63,
        " a" * 64,
        "a ",
        "b",
    ]
    texts += ["".join(rng.choices(symbols, k=rng.randint(1, 40))) for _ in range(3000)]
    pieces_by_doc = groupby(
        sorted(
            tokenize_and_split(documents(spark, texts), tokenizer_path, 64).collect()
        ),
        lambda row: row.doc_id,
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for text, (_, pieces) in zip(texts, pieces_by_doc, strict=True):
        token_ids = []
        for i, piece in enumerate(pieces):
            assert (piece.piece, piece.start, 4 * piece.length) == (
                i,
                len(token_ids),
                len(piece.ids),
            )
            assert piece.length == 64 or (i == 0 and 0 < piece.length < 64)
            token_ids += np.frombuffer(piece.ids, "<u4").tolist()
        assert token_ids == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]


def test_assembled_sequences_concatenate_document_tokens_in_order(spark):
    docs_df = create_df_with_conflicting_columns(
        spark, [(1, "one two three"), (1, "one two three"), (2, None), (3, "four five")]
    )
    pieces_df = tokenize_and_split(
        docs_df, resolve_tokenizer_path("byte_bpe_50k.json"), 8
    )
    token_ids_by_doc = {row.doc_id: row.ids for row in pieces_df.collect()}
    sequences = assemble_sequences(pack_best_fit(pieces_df, 8)).collect()
    assert sorted(doc_id for sequence in sequences for doc_id in sequence.doc_ids) == [
        1,
        1,
        2,
        3,
    ]
    assert len(sequences) == 2
    for sequence in sequences:
        assert sequence.ids == b"".join(
            token_ids_by_doc[doc_id] for doc_id in sequence.doc_ids
        )
        assert len(sequence.ids) == 4 * sequence.n_tokens


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark):
    assert (
        tokenize_and_split(
            documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_split(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )
