import math

import numpy as np
import pytest

from runlens.llm import range_join
from runlens.llm.top_k import quantise, top_k
from tests.llm import brute_force
from tests.llm.brute_force import EMBEDDINGS, index_by_first_column, table

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def make_embeddings(spark, rows):
    return table(spark, EMBEDDINGS, rows).selectExpr(
        "*", "'x' AS vector", "0 AS score", "1 AS kept"
    )


@pytest.mark.parametrize(("k", "spread", "bin_bits"), [(7, 3, 4), (500, 2**28, 16)])
def test_top_k_matches_brute_force(spark, k, spread, bin_bits):
    rng = np.random.default_rng(k)
    vectors = rng.uniform(-spread, spread, (60, 3)).tolist()
    vectors += [[2.5, 2.5, 2.5]] * 40 + [[], [0.0, 0.0], [1.0] * 5]
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate([*vectors, *INVALID_VECTORS, [1e30]])
    ]
    quantised_df = quantise(
        make_embeddings(spark, [*rows, rows[0], (None, [9.0], 0)]), scale=2
    )
    result_df = top_k(
        quantised_df.filter("vec_id % 3 != 2"),
        quantised_df,
        k,
        block_size=40,
        bin_bits=bin_bits,
    )
    quantised_rows = [
        (vec_id, [math.floor(2 * x) for x in vector])
        for vec_id, vector in enumerate(vectors)
    ]
    queries = [row for row in quantised_rows if row[0] % 3 != 2]
    assert sorted(map(tuple, result_df.collect())) == brute_force.top_k(
        queries, quantised_rows, k
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 0)]])
def test_top_k_returns_no_hits_for_empty_or_single_row_input(spark, rows):
    quantised_df = quantise(make_embeddings(spark, rows), scale=2)
    assert top_k(quantised_df, quantised_df, 3).collect() == []


def test_range_join_matches_brute_force_across_cells_and_blocks(spark):
    rng = np.random.default_rng(5)
    scattered = rng.normal(size=(240, 4)).tolist()
    clustered = (1 + rng.normal(size=(90, 4)) / 6).tolist()
    edge_cases = [
        *INVALID_VECTORS,
        [],
        [0.0] * 4,
        [0.0] * 4,
        [1.0, 1.0],
        [1e200, 1e200],
        [1e-200, 1e-200],
    ]
    vectors = [*scattered, *clustered, *[scattered[0]] * 30, *edge_cases]
    rows = [
        (vec_id, vector, int(vec_id % 5 == 3 and vec_id < 300))
        for vec_id, vector in enumerate(vectors)
    ]
    rows += [(1000, clustered[0], None), (1001, clustered[0], None)]
    source_df = make_embeddings(spark, [*rows, rows[1], (None, clustered[0], 0)])
    result_df = range_join.find_embedding_duplicates(
        source_df, 0.97, within="label", cell_size=10, max_pivots=20
    )
    assert index_by_first_column(result_df) == brute_force.embedding_duplicates(
        rows, 0.97
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        range_join.find_embedding_duplicates(make_embeddings(spark, []), 0.9).collect()
        == []
    )
