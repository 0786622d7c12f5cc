import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from runlens.session import as_work_table
from tests.llm.brute_force import (
    DOCUMENTS,
    assert_packed,
    generate_text,
    table,
    tokenizer,
)

SCHEMA = pa.schema(
    [
        *DOCUMENTS,
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)
ARTICLE = generate_text(1, 200)
PASSAGE = generate_text(2, 60)
# (input text, expected output or None if dropped). The email address is synthetic.
INPUTS_AND_EXPECTED = [
    (ARTICLE, ARTICLE),
    (ARTICLE.upper().replace("É", "é"), None),
    (f"{ARTICLE} and more", None),
    (f"{generate_text(3, 100)}: {PASSAGE}", f"{generate_text(3, 100)}: {PASSAGE}"),
    (f"{generate_text(4, 100)}, {PASSAGE}", f"{generate_text(4, 100)},"),
    (PASSAGE, None),
    ("write to nobody@example.org", "write to <EMAIL>"),
    ("12345 ?!", None),
    ("", None),
    (None, None),
]


def make_corpus(spark, rows, lang="xx"):
    return table(
        spark,
        SCHEMA,
        [
            (i, text, lang, None, None if text is None else len(text))
            for i, text in rows
        ],
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rows = list(enumerate(text for text, _ in INPUTS_AND_EXPECTED))
    make_corpus(spark, [*rows, rows[0]]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pieces = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert_packed(pieces, 2048)
    ids_by_doc = {
        piece.doc_id: np.frombuffer(piece.ids, "<u2").tolist() for piece in pieces
    }
    assert {
        doc_id: tokenizer().decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == {
        doc_id: expected
        for doc_id, (_, expected) in enumerate(INPUTS_AND_EXPECTED)
        if expected
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_edge_case_rows_and_conflicting_columns(spark, name, stage):
    rows = [(0, None), (1, ""), (None, "no id"), (3, generate_text(5, 20_000))]
    conflicting_columns = [
        "score",
        "kept",
        "spans",
        "rest",
        "copy",
        "has_text",
        "`a.b`",
    ]
    docs_df = make_corpus(spark, rows).selectExpr(
        "*", *(f"7 AS {column}" for column in conflicting_columns)
    )
    result_df = as_work_table(stage(spark, docs_df, ""))
    expected_df = docs_df.filter("text != ''") if name == "language_id" else docs_df
    assert result_df.dtypes == docs_df.dtypes
    assert set(result_df.collect()) == set(expected_df.collect())


def test_language_filter_drops_only_non_alphabetic_texts_when_unlabelled(spark):
    docs_df = make_corpus(spark, enumerate(["word", "123"]), lang=None)
    assert corpus_pipeline.keep_identified_languages(
        spark, docs_df, ""
    ).collect() == docs_df.take(1)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    make_corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
