"""Exact top-k inner product search using histogram selection.

Queries and candidate rows are partitioned into blocks, and each task scores one pair of blocks. The
full score matrix is never shuffled. Instead, each pass aggregates across blocks a histogram of the
range known to contain a query's kth score, and narrows that range to one bin. Once the bins are
single values, a final pass keeps the scores at or above that value. Each pass emits at most k small
rows per query and block.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    struct,
    transform,
    xxhash64,
)

from runlens.llm.arrays import to_padded_matrix
from runlens.llm.vectors import is_finite, deduplicate_vectors
from runlens.session import as_work_table

# With squared norms below this limit, every score and score difference fits in 64 bits.
_MAX_SQUARED_NORM = 2.0**61
_MAX_EXACT_DOUBLE_INT = 1 << 53
_QUERY_BATCH_SIZE = 64

# (the query's `low` and `wanted`, ids, scores) -> two columns of equal length.
ScoreReducer = Callable[
    [int, int, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def quantise(
    df: DataFrame, scale: float, vector_column: str = "embedding"
) -> DataFrame:
    """Return (`vec_id`, `vector`) with each component x quantised to the integer floor(scale * x).

    Drops vectors that are null, contain null or non-finite components, or have a norm large enough
    for a score to overflow 64 bits. Also drops rows with a null id and deduplicates by id.
    """
    scaled = transform(vector_column, lambda value: value.cast("double") * scale)
    return (
        deduplicate_vectors(df.select("vec_id", scaled.alias("vector")))
        .filter(is_finite(col("vector")) & (_squared_norm() < _MAX_SQUARED_NORM))
        .withColumn("vector", transform("vector", lambda value: floor(value)))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_size: int = 8192,
    bin_bits: int = 8,
) -> DataFrame:
    """Return up to `k` top matches per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs must be in the format returned by `quantise`; other columns are ignored. Ties go to
    the smaller `vec_id`, however many rows tie. If dimensions differ, the shorter vector is treated
    as zero-padded. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, candidates = (
        as_work_table(df.select("vec_id", "vector")) for df in (queries, candidates)
    )
    query_blocks, max_query_norm = _get_block_count_and_max_norm(queries, block_size)
    row_blocks, max_row_norm = _get_block_count_and_max_norm(candidates, block_size)
    bound = math.ceil(1.01 * max_query_norm * max_row_norm)
    grid = _BlockGrid(candidates, query_blocks, row_blocks, exclude_self, bound)

    # Invariant: the kth score has descending rank `wanted` within [low, low + 2^bits - 1].
    ranges = queries.selectExpr(
        "vec_id AS query_id", "vector", f"{-bound}L low", f"{k}L wanted"
    )
    bits = (2 * bound).bit_length()
    while bits:
        shift = max(0, bits - bin_bits)
        histograms = grid.summarise(
            ranges, _top_bins_reducer(bits, shift), "bin", "scores"
        )
        ranges = as_work_table(_narrow_score_ranges(ranges, histograms, shift))
        bits = shift

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    hits = grid.summarise(ranges, _select_top_scores, "vec_id", "score")
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class _BlockGrid:
    """The Cartesian product of query blocks and candidate row blocks."""

    rows: DataFrame
    query_blocks: int
    row_blocks: int
    skip_own_id: bool
    bound: int

    def summarise(
        self, ranges: DataFrame, reducer: ScoreReducer, *column_names: str
    ) -> DataFrame:
        """Score all pairs and apply `reducer` to each query's scores within each row block."""
        column_names, exclude_self = ["query_id", *column_names], self.skip_own_id
        exact_dtype = np.float64 if self.bound < _MAX_EXACT_DOUBLE_INT else np.int64

        def reduce_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            results = [np.empty((3, 0), np.int64)]
            ids = candidates["vec_id"].to_numpy()
            query_ranges = zip(
                *(queries[name].to_pylist() for name in ("query_id", "low", "wanted"))
            )
            for (query_id, low, wanted), scores in zip(
                query_ranges, _iter_scores(queries, candidates, exact_dtype)
            ):
                eligible = ids != query_id if exclude_self else slice(None)
                keys, values = reducer(low, wanted, ids[eligible], scores[eligible])
                results.append(
                    np.array([np.full(len(keys), query_id), keys, values], np.int64)
                )
            return pa.table(list(np.hstack(results)), column_names)

        tile_keys = ["query_block", "row_block"]
        queries = _replicate_across_blocks(
            ranges, "query_id", tile_keys, self.query_blocks, self.row_blocks
        )
        candidates = _replicate_across_blocks(
            self.rows, "vec_id", tile_keys[::-1], self.row_blocks, self.query_blocks
        )
        tiles = queries.groupBy(tile_keys).cogroup(candidates.groupBy(tile_keys))
        return tiles.applyInArrow(
            reduce_tile, ", ".join(f"{name} long" for name in column_names)
        )


def _squared_norm() -> Column:
    return aggregate("vector", lit(0.0), lambda total, value: total + F.pow(value, 2))


def _get_block_count_and_max_norm(
    vectors: DataFrame, block_size: int
) -> tuple[int, float]:
    """Return the number of blocks needed for the vectors, and their maximum L2 norm."""
    count, max_squared_norm = vectors.agg(F.count("*"), F.max(_squared_norm())).first()
    return max(1, math.ceil(count / block_size)), math.sqrt(max_squared_norm or 0)


def _replicate_across_blocks(
    df: DataFrame, key: str, tile_keys: list[str], num_blocks: int, num_replicas: int
) -> DataFrame:
    """Hash each row to one block and replicate it for every block of the other input."""
    block_id = pmod(xxhash64(key), lit(num_blocks)).cast("int")
    other_block_id = explode(sequence(lit(0), lit(num_replicas - 1)))
    return df.select(
        "*", block_id.alias(tile_keys[0]), other_block_id.alias(tile_keys[1])
    )


def _iter_scores(
    queries: pa.Table, candidates: pa.Table, exact_dtype: type
) -> Iterator[np.ndarray]:
    left, right = (
        to_padded_matrix(table["vector"]).astype(exact_dtype)
        for table in (queries, candidates)
    )
    width = min(left.shape[1], right.shape[1])
    for start in range(0, len(left), _QUERY_BATCH_SIZE):
        products = left[start : start + _QUERY_BATCH_SIZE, :width] @ right[:, :width].T
        yield from products.astype(np.int64)


def _top_bins_reducer(bits: int, shift: int) -> ScoreReducer:
    """Build a reducer that returns just enough of a block's top bins to cover `wanted` scores."""

    def compute_histogram(
        low: int, wanted: int, _: np.ndarray, scores: np.ndarray
    ) -> tuple:
        relative_scores = scores - low
        counts = np.bincount(relative_scores[relative_scores >> bits == 0] >> shift)
        counts_above = counts.sum() - np.cumsum(counts)
        bins = np.flatnonzero((counts > 0) & (counts_above < wanted))
        return bins, counts[bins]

    return compute_histogram


def _narrow_score_ranges(
    ranges: DataFrame, histograms: DataFrame, shift: int
) -> DataFrame:
    """Narrow each query's range to the lowest bin that contains one of its top k scores."""
    descending_window = Window.partitionBy("query_id").orderBy(desc("bin"))
    bins = (
        histograms.groupBy("query_id", "bin")
        .agg(F.sum("scores").alias("scores"))
        .withColumn("higher", F.sum("scores").over(descending_window) - col("scores"))
        .groupBy("query_id")
        .agg(collect_list(struct("bin", "higher")).alias("bins"))
    )
    cutoff_bin = array_min(
        F.filter("bins", lambda entry: entry["higher"] < col("wanted"))
    )
    return ranges.join(bins, "query_id").select(
        "query_id",
        "vector",
        (col("low") + shiftleft(cutoff_bin["bin"], shift)).alias("low"),
        (col("wanted") - cutoff_bin["higher"]).alias("wanted"),
    )


def _select_top_scores(
    kth: int, wanted: int, ids: np.ndarray, scores: np.ndarray
) -> tuple:
    tied = np.flatnonzero(scores == kth)
    selected = np.append(
        np.flatnonzero(scores > kth), tied[np.argsort(ids[tied])[:wanted]]
    )
    return ids[selected], scores[selected]
