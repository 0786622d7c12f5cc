import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from runlens.llm import token_matrices
from runlens.llm.pieces import PIECES_PER_WINDOW, tokenize_into_pieces
from runlens.llm.vector_packing import (
    SequenceLimits,
    dot_product_packing,
    pack_examples,
)
from runlens.llm.vocabulary import load_vocabulary
from tests.llm.brute_force import (
    DOCUMENTS,
    assert_packed,
    documents,
    generate_text,
    table,
    token_ids,
)

EOS_TOKEN_ID = 50256


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.mark.parametrize("capacity", [1, 16, 100])
def test_best_fit_decreasing_matches_linear_scan(capacity):
    lengths = np.random.default_rng(capacity).integers(1, capacity + 1, 400)
    bins = token_matrices.best_fit_decreasing(lengths, capacity)
    free_by_bin = {}
    for item in np.argsort(-lengths, kind="stable"):
        best_fit = min(
            (free for free in free_by_bin.values() if free >= lengths[item]),
            default=capacity,
        )
        assert free_by_bin.get(bins[item], capacity) == best_fit
        free_by_bin[bins[item]] = best_fit - lengths[item]


def test_written_matrices_round_trip_edge_case_rows(spark, vocabulary, tmp_path):
    rows = [
        (0, None),
        (1, ""),
        (2, generate_text(2, 2000)),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
    ]
    source_df = table(spark, DOCUMENTS, rows).selectExpr(
        "*", "0 AS start", "'x' AS prompt"
    )
    packed_df = token_matrices.pack_matrices(
        source_df, vocabulary, EOS_TOKEN_ID, length=32
    )
    stored_df = token_matrices.write_matrices(packed_df, str(tmp_path / "matrices"))
    (batch,) = stored_df.toArrow().combine_chunks().to_batches()
    ids, positions = token_matrices.to_matrices(
        batch, token_matrices.get_layout(stored_df)
    )
    assert ids.shape == positions.shape == (len(batch), 32)

    actual = Counter()
    for row, row_ids, row_positions in zip(
        batch.to_pylist(), ids, positions, strict=True
    ):
        boundaries = row["cu_seqlens"]
        expected_positions = [
            position for length in np.diff(boundaries) for position in range(length)
        ]
        assert row_positions.tolist() == expected_positions + [0] * (
            32 - row["n_tokens"]
        )
        _, *segments, padding = map(tuple, np.split(row_ids, boundaries))
        assert set(padding) <= {EOS_TOKEN_ID}
        actual.update(zip(row["doc_ids"], row["doc_starts"], segments, strict=True))
    tokenized_docs = [
        (doc_id, (*token_ids(text), EOS_TOKEN_ID)) for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, start, ids[start : start + 32])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 32)
    )


def test_empty_input_returns_no_sequences(spark, vocabulary):
    empty_df = documents(spark, [])
    assert (
        token_matrices.pack_matrices(empty_df, vocabulary, EOS_TOKEN_ID).collect() == []
    )
    assert (
        pack_examples(
            tokenize_into_pieces(empty_df, vocabulary, 8, EOS_TOKEN_ID),
            SequenceLimits(),
        ).collect()
        == []
    )


def test_long_prompts_are_paired_with_long_answers():
    demands = np.array([[5] * 8, [1] * 8, [1, 1, 1, 1, 5, 5, 5, 5]])
    bins, offsets = dot_product_packing(demands, np.array([10, 4, 6]))
    assert bins.tolist() == [0, 1, 2, 3] * 2
    assert offsets.tolist() == [5] * 4 + [0] * 4


def test_instruction_packing_respects_token_segment_and_loss_limits(spark, vocabulary):
    # The prompts and answers are synthetic.
    rng = random.Random(3)
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=40)
    rows = [
        (i, "yes " * rng.randrange(50), "why " * rng.randrange(30)) for i in range(200)
    ]
    rows += [(200, None, None), (201, "", "why")]
    source_df = table(spark, DOCUMENTS.append(pa.field("question", pa.string())), rows)
    pieces_df = tokenize_into_pieces(
        source_df, vocabulary, limits.longest_piece, EOS_TOKEN_ID, prompt="question"
    )
    packed = pack_examples(pieces_df, limits).collect()

    assert_packed(packed, limits.tokens)
    assert (
        max(Counter(piece.sequence_id for piece in packed).values()) == limits.segments
    )
    loss_tokens_by_sequence = Counter()
    loss_tokens_by_doc = Counter()
    for piece in packed:
        loss_tokens_by_sequence[piece.sequence_id] += piece.loss_tokens
        loss_tokens_by_doc[piece.doc_id] += piece.loss_tokens
    assert max(loss_tokens_by_sequence.values()) == limits.loss_tokens
    assert loss_tokens_by_doc == {
        doc_id: len(token_ids(answer)) + 1 for doc_id, answer, _ in rows
    }
    assert sorted(pack_examples(pieces_df.repartition(3), limits).collect()) == sorted(
        packed
    )


def test_packs_all_edge_case_and_heavily_duplicated_examples(spark):
    num_copies = 2 * PIECES_PER_WINDOW + 5
    examples_df = spark.range(num_copies + 2).selectExpr(
        "7 AS doc_id",
        "CAST(NULL AS BIGINT) AS start",
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN 99 ELSE 2 END AS length",
        "-1 AS loss_tokens",
        "'old' AS offset",
        "'mine' AS lane",
    )
    packed = pack_examples(examples_df, SequenceLimits(tokens=8)).collect()
    piece_counts = Counter(piece.sequence_id for piece in packed if piece.length)
    assert len(packed) == num_copies + 2 and {piece.lane for piece in packed} == {
        "mine"
    }
    assert [
        piece_counts[piece.sequence_id] for piece in packed if piece.length == 99
    ] == [1]
    assert max(piece_counts.values()) == 4 and len(piece_counts) <= num_copies / 4 + 4
