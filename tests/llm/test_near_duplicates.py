import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from runlens.llm import links
from runlens.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from runlens.llm.shingles import Similarity, compute_shingle_sets
from tests.llm import brute_force
from tests.llm.brute_force import (
    DOCUMENTS,
    index_by_first_column,
    documents,
    generate_text,
    table,
)


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def test_clusters_chains_and_edge_cases_match_brute_force(spark, many_partitions):
    long_text = generate_text(1, 300)
    short_text = generate_text(2, 30)
    words = generate_text(3, 400).split()
    texts = [
        apply_random_edits(long_text, 1 + seed % 20, seed) for seed in range(15, 75)
    ]
    texts += [apply_random_edits(short_text, seed % 3, seed) for seed in range(40)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    # A Jaccard similarity of 4/5 is exactly at the threshold; 3/4 is below it.
    texts += ["a b c d e", "a b c d e f", "p q r s", "p q r s t"]
    texts += [
        None,
        None,
        "",
        " \n",
        "One",
        "one\t",
        "É",
        "é",
        "x\xa0y",
        "x y",
        "x " * 200_000,
        "x x",
    ]
    rows = list(enumerate(texts))
    source_df = table(spark, DOCUMENTS, [*rows, rows[0], (None, long_text)])
    result_df = find_near_duplicates(
        source_df.selectExpr("*", "1 id", "2 size"), words=2, block_size=8
    )
    assert index_by_first_column(result_df) == brute_force.near_duplicates(
        rows, words=2
    )


def test_chain_of_truncated_copies_stays_connected_across_blocks(spark):
    # Sort the synthetic words by hash so that every truncated copy has the same sketch.
    vocabulary = [f"word{i}" for i in range(400)]
    words = [
        vocabulary[index]
        for index in np.argsort(compute_shingle_sets(pa.array(vocabulary), 1)[0])
    ]
    texts = [
        " ".join(words[:size]) for size in (70, 85, 100, 120, 145, 175, 210, 256, 320)
    ]
    texts += [" ".join([*words[:-1], f"ending{i}"]) for i in range(80)]
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(
        table(spark, DOCUMENTS, rows), words=1, block_size=8
    )
    expected = brute_force.near_duplicates(rows, words=1)
    assert {component for _, component, _ in expected.values()} == {0}
    assert index_by_first_column(result_df) == expected


def test_prefers_non_blank_text_for_duplicate_ids(spark):
    text = generate_text(1, 40)
    rows = [
        (1, None),
        (1, ""),
        (1, text),
        (1, text),
        (2, text),
        (3, None),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(table(spark, DOCUMENTS, rows))
    assert index_by_first_column(deduplicated_df) == {
        1: (text,),
        3: (None,),
        None: (text,),
    }


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("union", [5, 60, 65, 100, 2000])
def test_sketch_filters_keep_pairs_at_threshold(union):
    similarity = Similarity.of(0.8, k=64, miss_rate=1e-6)
    rng = np.random.default_rng(union)
    for _ in range(300):
        hashes = rng.integers(-(2**62), 2**62, union)
        first_only_count = rng.integers(union // 5 + 1)
        sets = [
            np.sort(hashes[: first_only_count + union * 4 // 5]),
            np.sort(hashes[first_only_count:]),
        ]
        sizes = np.array(list(map(len, sets)))
        sketches = similarity.sketch_matrix(
            np.concatenate(sets), np.cumsum([0, *sizes])
        )
        assert similarity.estimate_passes(sketches[0], sketches[1:]).all()
        overlap = len(np.intersect1d(sets[0][:64], sets[1][:64]))
        assert overlap >= similarity.least_overlap(sizes).max()


def test_skewed_key_is_split_without_replicating_guest_rows(spark):
    members_df = spark.range(3000).selectExpr("id", "0 AS key", "id >= 5 AS guest")
    tiled_rows = links.assign_tiles(members_df, ["key"], lit(1), 100).collect()
    tile_sizes = Counter((row.low_block, row.high_block) for row in tiled_rows)
    assert max(tile_sizes.values()) < 200
    assert sum(row.guest for row in tiled_rows) == 2995
    assert sum(not row.guest for row in tiled_rows) == 5 * len(tile_sizes)


def test_skewed_key_tiles_spread_across_partitions_without_broadcast(plain_session):
    members_df = plain_session.range(3000).selectExpr(
        "id", "id div 5000 AS key", "id >= 5 AS guest"
    )
    tiles_df = (
        links.assign_tiles(members_df, ["key"], lit(1), 100)
        .groupBy("key", *links.TILE_KEYS)
        .count()
    )
    tiles_per_partition = Counter(
        partition_id
        for (partition_id,) in tiles_df.select(spark_partition_id()).collect()
    )
    assert max(tiles_per_partition.values()) < tiles_per_partition.total() / 3
