"""Compare the built-in queries with brute-force references on full generated tables."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from runlens.llm import queries
from tests.comparison import assert_matches, connect_duckdb
from tests.llm import brute_force
from tests.llm.brute_force import index_by_first_column, read_source_rows, token_ids


@pytest.fixture(scope="module")
def folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return dict(read_source_rows(folder, "documents", "doc_id", "text"))


def sha256_hex(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_document_shards(spark, folder, texts):
    rows = queries.document_shards(spark, folder).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = sorted(
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    )
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    assert all(
        0 <= row.shard < 40 and row.grown_shard in (row.shard, 40) for row in rows
    )


def test_slots_for_null_ids_are_independent_of_input_order(spark, tmp_path):
    rows = [(None, f"text {i}") for i in range(200)]

    def compute_slots(name, input_rows):
        docs_df = brute_force.table(spark, brute_force.DOCUMENTS, input_rows).coalesce(
            1
        )
        docs_df.write.parquet(str(tmp_path / name / "documents.parquet"))
        sharded_df = queries.document_shards(spark, str(tmp_path / name))
        return index_by_first_column(sharded_df.select("slot", "text_crc32"))

    forward_slots = compute_slots("forwards", rows)
    assert sorted(forward_slots) == list(range(200))
    assert forward_slots == compute_slots("backwards", rows[::-1])


def test_document_with_null_id_is_used_for_training(spark, tmp_path):
    docs_df = brute_force.table(spark, brute_force.DOCUMENTS, [(None, "some words")])
    docs_df.selectExpr("*", "'xx' AS lang").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (row,) = queries.document_languages(spark, str(tmp_path)).collect()
    assert (row.held_out, row.lang_pred) == (False, "xx")


def test_token_digests(spark, folder, texts):
    assert index_by_first_column(queries.token_digests(spark, folder)) == {
        doc_id: (
            len(ids := token_ids(text)),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text),
        )
        for doc_id, text in texts.items()
    }


def test_nearest_embeddings(spark, folder):
    expected = connect_duckdb(folder).sql(queries.NEAREST_EMBEDDINGS_SQL)
    assert_matches(queries.nearest_embeddings(spark, folder), expected)


def test_training_matrices_contain_every_document(spark, folder, texts):
    rows = queries.training_matrices(spark, folder).collect()
    pieces = defaultdict(dict)
    for row in rows:
        segments = np.split(np.frombuffer(row.input_ids, "<u2"), row.cu_seqlens)[1:-1]
        for doc_id, start, segment in zip(
            row.doc_ids, row.doc_starts, segments, strict=True
        ):
            pieces[doc_id][start] = segment.tolist()
    restored = {
        doc_id: [token_id for start in sorted(parts) for token_id in parts[start]]
        for doc_id, parts in pieces.items()
    }
    assert restored == {
        doc_id: [*token_ids(text), 50256] for doc_id, text in texts.items()
    }
    assert sum(row.n_tokens for row in rows) > 0.98 * 2048 * len(rows)


def test_packed_pieces(spark, folder, texts):
    pieces = queries.packed_pieces(spark, folder).collect()
    ids = {
        doc_id: np.array([*token_ids(text), 1], "<u4") for doc_id, text in texts.items()
    }
    for piece in pieces:
        assert piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    sequence_lengths = brute_force.assert_packed(pieces, 2048)
    assert (
        sum(map(len, ids.values()))
        == sequence_lengths.total()
        > 0.98 * 2048 * len(sequence_lengths)
    )


def test_repeated_bytes(spark, folder, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert index_by_first_column(queries.repeated_bytes(spark, folder)) == {
        doc_id: (
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(removed_spans),
            sha256_hex(kept_bytes),
        )
        for doc_id, (removed_spans, kept_bytes) in brute_force.remove_repeated_spans(
            texts.items(), 50
        ).items()
    }


def test_document_duplicates(spark, folder, texts):
    expected = brute_force.near_duplicates(texts.items(), words=2)
    assert index_by_first_column(queries.document_duplicates(spark, folder)) == expected
    assert not all(is_kept for *_, is_kept in expected.values())


def test_similar_embeddings(spark, folder):
    rows = read_source_rows(folder, "embeddings", "vec_id", "embedding", "label")
    expected = brute_force.embedding_duplicates(rows, 0.93)
    assert index_by_first_column(queries.similar_embeddings(spark, folder)) == expected


def test_personal_data_spans(spark, folder, texts):
    actual = index_by_first_column(queries.personal_data_spans(spark, folder))
    assert actual.keys() == texts.keys()
    for doc_id, (*counts, base_digest, spans) in actual.items():
        certain_spans = brute_force.certain_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in certain_spans]
        kind_counts = Counter(span[0] for span in certain_spans)
        assert counts == [
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        ]
        assert base_digest == sha256_hex(",".join(serialized_spans))
        extra_spans = [
            span for span in spans.split(",") if span and span not in serialized_spans
        ]
        assert len(extra_spans) + len(serialized_spans) == spans.count(":") // 2
        assert [span.split(":")[0] for span in extra_spans] == ["secret"] * texts[
            doc_id
        ].lower().count('token = "')


def test_document_languages_accuracy_on_held_out_documents(spark, source_dir):
    labels = dict(read_source_rows(source_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, source_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert np.mean(is_correct) > 0.97
