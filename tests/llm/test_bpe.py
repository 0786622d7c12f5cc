import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runlens.llm import bpe
from runlens.llm.vocabulary import load_vocabulary
from tests.llm.brute_force import documents, generate_text, token_ids, tokenizer

# Synthetic fragments that cover edge cases in the pre-tokenization rules.
FRAGMENTS = [
    *["a", "the", "é", "é", "漢", "😀", "1", "٣", "!", "\0", "<|endoftext|>", "<|"],
    *[" ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", "　"],
    *["'", "'s", "'T", "ll", "re", "d"],
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe.Codec(vocabulary)


def test_encoding_mixed_fragments_matches_reference_tokenizer(codec):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(10))) for _ in range(5000)]
    texts.append(generate_text(1, 3000))
    for _ in range(2):
        assert codec.encode(pa.array(texts)).to_pylist() == list(map(token_ids, texts))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(), min_size=1))
def test_arbitrary_text_matches_reference_tokenizer_and_round_trips(codec, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(token_ids, texts))
    assert codec.decode(ids).to_pylist() == texts


def test_edge_case_rows_round_trip(spark, vocabulary):
    texts = [None, "", "same", "same", "a" * 20_001, " " * 3000 + "x", "ab " * 100_000]
    df = documents(spark, texts).selectExpr("*", "1 AS IDS", "2 AS c0", "3 AS `a.b`")
    actual = bpe.decode(bpe.encode(df, vocabulary), vocabulary)
    assert actual.columns == ["doc_id", "text", "c0", "a.b", "ids", "decoded"]
    assert sorted(map(tuple, actual.collect())) == [
        (doc_id, text, 2, 3, token_ids(text), text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert bpe.round_trip(df.limit(0), vocabulary).collect() == []


def test_decoding_edge_case_ids_matches_reference_tokenizer(codec):
    partial_char_ids = token_ids("漢")[:1]
    id_lists = [partial_char_ids, [64, 50256, 10**6], []]
    expected = [tokenizer().decode(ids, skip_special_tokens=False) for ids in id_lists]
    actual = codec.decode(
        pa.array([*id_lists, None, [None, -5, 64]], pa.list_(pa.int32()))
    )
    assert actual.to_pylist() == [*expected, "", "a"]


def test_special_tokens_encode_as_plain_text_when_disabled(vocabulary):
    (ids,) = bpe.Codec(vocabulary, special_tokens=False).encode(
        pa.array(["<|endoftext|>"])
    )
    assert ids.as_py() == token_ids("<|") + token_ids("endoftext") + token_ids("|>")


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
