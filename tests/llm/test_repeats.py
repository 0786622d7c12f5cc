import random

import numpy as np
import pytest

from runlens.llm.prefix_free import PrefixFreeParser
from runlens.llm.repeats import remove_repeats
from tests.llm import brute_force
from tests.llm.brute_force import DOCUMENTS, documents, generate_text, table


def generate_repetitive_texts(length):
    """Generate texts with shared substrings of sizes around `length`, runs and NUL bytes."""
    rng = random.Random(length)
    source = "".join(rng.choices("ab\0 é", k=12 * length))

    def sample_substring():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(2 * length)]

    texts = [
        "".join(sample_substring() for _ in range(rng.randrange(5))) for _ in range(150)
    ]
    runs = [
        "z" * (length - 1),
        "z" * length,
        "z" * 200_000,
        "yz" * 90_000,
        "zy" * length,
    ]
    overlapping_texts = [
        generate_text(1, 40)[:length],
        generate_text(1, 40)[length // 2 :],
        generate_text(1, 40),
    ]
    nul_bytes = ["\0" * 2 * length, "\0" * length]
    duplicates = [generate_text(2, 30)] * 30
    return [None, "", *texts, *runs, *overlapping_texts, *nul_bytes, *duplicates]


@pytest.mark.parametrize(
    ("length", "frequent"), [(50, 4096), (50, 6), (12, 20), (101, 10)]
)
def test_removed_ranges_match_brute_force(spark, length, frequent):
    texts = generate_repetitive_texts(length)
    source_df = documents(spark, texts).repartition(5)
    actual = remove_repeats(
        source_df, length, bucket_bytes=50_000, frequent=frequent
    ).collect()
    expected = brute_force.remove_repeated_spans(list(enumerate(texts)), length)
    assert {
        row.doc_id: (list(map(tuple, row.removed)), row.kept) for row in actual
    } == expected


def test_multiple_relay_levels_do_not_change_removed_ranges(spark):
    texts = generate_repetitive_texts(50)
    source_df = documents(spark, texts).repartition(7)
    actual = remove_repeats(
        source_df, bucket_bytes=20_000, frequent=6, fan_in=2
    ).collect()
    expected = brute_force.remove_repeated_spans(list(enumerate(texts)), 50)
    assert {
        row.doc_id: (list(map(tuple, row.removed)), row.kept) for row in actual
    } == expected


def test_handles_edge_case_ids_conflicting_columns_and_utf8_boundaries(spark):
    # Each pair of accented letters shares one UTF-8 byte.
    shared = "0123456789" * 6
    rows = [
        (-4, f"é{shared}é"),
        (-4, f"é{shared}é"),
        (2, f"ũ{shared}è"),
        (None, shared),
    ]
    source_df = table(spark, DOCUMENTS, rows).selectExpr("1 AS kept", "*", "2 AS block")
    result_df = remove_repeats(source_df, whole_characters=True)
    assert result_df.columns == ["doc_id", "text", "block", "removed", "kept"]
    remaining = sorted(row.kept.decode() for row in result_df.collect())
    assert remaining == ["", rows[0][1], rows[0][1], "ũè"]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_phrase_suffixes_are_prefix_free_and_cover_every_offset():
    parser = PrefixFreeParser(20)
    data = bytes(random.Random(1).choices(b"ab", k=3000))
    _, triggers, suffix_counts, _ = parser.parse(
        np.frombuffer(data, np.uint8), np.array([0, len(data)])
    )
    suffixes = {
        start: data[start : trigger + parser.window]
        for trigger, count in zip(triggers, suffix_counts, strict=True)
        for start in range(trigger - count, trigger)
    }
    assert suffixes.keys() >= set(range(len(data) - 19))
    sorted_suffixes = sorted(set(suffixes.values()))
    assert max(map(len, sorted_suffixes)) <= 20
    assert not any(map(bytes.startswith, sorted_suffixes[1:], sorted_suffixes))
