"""Near-duplicate embedding detection using an exact metric range join.

On the unit sphere, a cosine similarity of at least t means a distance of at most r = sqrt(2 - 2t).
Each vector is assigned to the Voronoi cell of its nearest pivot. By the triangle inequality it can
have a neighbour in another cell only if it lies within r of the hyperplane bisecting the two
pivots, so it is replicated only to those cells (flagged as `guest`). Each cell is then joined
independently and emits node degrees and spanning trees instead of all matching pairs.

The replication factor depends on the data: it is low for clustered or low-dimensional data, and
approaches the number of cells for uniform high-dimensional data, where no exact method can prune.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    explode,
    expr,
    least,
    lit,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from runlens.llm.arrays import to_padded_matrix, union_sets
from runlens.llm.batches import to_record_batch
from runlens.llm.components import label_components_by_min_id
from runlens.llm.links import TILE_KEYS, assign_tiles
from runlens.llm.vectors import is_finite, deduplicate_vectors
from runlens.session import as_work_table

_VECTOR_SPACE_KEYS = ["space", "dimensions"]
# Added to the radius so that rounding errors can only add a replica, never drop one.
_TOLERANCE = 1e-6
_VECTOR_BATCH_SIZE = 256


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float,
    vector_col: str = "embedding",
    within: str | None = None,
    cell_size: int = 2048,
    max_pivots: int = 1024,
) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least `threshold`.

    Return one row per `vec_id` with its neighbour count (`n_links`), the minimum id in its
    connected component (`component_id`), and whether it is that representative (`kept`).

    Vectors are compared only if they have the same dimension and the same non-null `within` value.
    Null vectors, zero vectors and vectors with a null or non-finite element match nothing. Rows
    with a null id are dropped, duplicate ids count once, and other columns are ignored. Identical
    vectors are deduplicated before the join and weighted by their count. `cell_size` and
    `max_pivots` affect performance only, never the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    space = (col(within) if within else lit(0)).alias("space")
    double_vector = col(vector_col).cast("array<double>").alias("vector")
    vectors = as_work_table(
        deduplicate_vectors(df.select("vec_id", space, double_vector))
    )
    is_valid = is_finite(col("vector")) & exists("vector", lambda value: value != 0)
    points = as_work_table(
        vectors.filter(col("space").isNotNull() & is_valid)
        .groupBy("space", "vector")
        .agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
        .withColumn("dimensions", size("vector"))
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, threshold)

    cell_keys = [*_VECTOR_SPACE_KEYS, "cell"]
    tiles = assign_tiles(
        _assign_cells(points, threshold, cell_size, max_pivots),
        cell_keys,
        lit(1),
        2 * cell_size,
    )
    matches_df = as_work_table(
        tiles.groupBy(*cell_keys, *TILE_KEYS).applyInArrow(
            join_tile, "id long, root long, links long"
        )
    )
    components = label_components_by_min_id(
        matches_df.selectExpr("root AS source", "id AS target")
    )
    degrees_df = (
        matches_df.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(components, "id")
    )
    return (
        vectors.join(points.join(degrees_df, "id", "left"), ["space", "vector"], "left")
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            "coalesce(component_id, id, vec_id) AS component_id",
        )
        .withColumn("kept", col("vec_id") == col("component_id"))
    )


def _assign_cells(
    points: DataFrame, threshold: float, cell_size: int, max_pivots: int
) -> DataFrame:
    """Assign each point to its `cell`, with `guest` replicas in nearby higher-numbered cells.

    All vector spaces share one bounded list of pivots, and each uses as many as its size requires.
    """
    num_cells = least(ceil(count("*") / cell_size), lit(max_pivots)).alias("cells")
    spaces = as_work_table(points.groupBy(_VECTOR_SPACE_KEYS).agg(num_cells))
    (num_pivots,) = spaces.agg(F.max("cells")).first()
    sample = (
        points.orderBy(xxhash64("id"), "id")
        .limit(num_pivots or 1)
        .select("vector")
        .toArrow()
    )
    pivots = points.sparkSession.sparkContext.broadcast(
        to_padded_matrix(sample["vector"])
    )
    radius = math.sqrt(2 - 2 * threshold) + _TOLERANCE

    def add_memberships(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = _l2_normalise(pivots.value)
        pivot_distances = np.sqrt((2 - 2 * centres @ centres.T).clip(0))
        for batch in batches:
            for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
                chunk = batch.slice(start, _VECTOR_BATCH_SIZE)
                yield to_record_batch(
                    *chunk.columns,
                    *_compute_cell_memberships(
                        chunk, centres, radius * pivot_distances + _TOLERANCE
                    )
                )

    joined_df = points.join(spaces, _VECTOR_SPACE_KEYS)
    schema = StructType(
        [*joined_df.schema, *StructType.fromDDL("home long, visited array<long>")]
    )
    return (
        as_work_table(joined_df.mapInArrow(add_memberships, schema))
        .withColumn("cell", explode("visited"))
        .select(
            *_VECTOR_SPACE_KEYS,
            "cell",
            "id",
            "vector",
            "copies",
            expr("cell != home").alias("guest")
        )
    )


def _compute_cell_memberships(
    points: pa.RecordBatch, centres: np.ndarray, margins: np.ndarray
) -> list:
    """Return each point's primary cell and the list of all cells it is assigned to.

    A point's distance to the hyperplane bisecting two pivots is the difference between its cosine
    similarities to them, divided by the distance between the pivots.
    """
    vectors = _l2_normalise(to_padded_matrix(points["vector"]))
    num_dims = min(vectors.shape[1], centres.shape[1])
    cell_ids = np.arange(len(centres))
    cosines = vectors[:, :num_dims] @ centres[:, :num_dims].T
    cosines[cell_ids >= points["cells"].to_numpy()[:, None]] = -np.inf
    primary_cell = cosines.argmax(axis=1)
    cosine_gap = cosines.max(axis=1, keepdims=True) - cosines
    is_member = (cosine_gap <= margins[primary_cell]) & (
        cell_ids >= primary_cell[:, None]
    )
    return [
        primary_cell,
        pa.array([cell_ids[mask] for mask in is_member], pa.list_(pa.int64())),
    ]


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the neighbour count and union-find root of each vector with a match in this tile."""
    ids, copies, block, is_replica = (
        tile[name].to_numpy() for name in ("id", "copies", "block", "guest")
    )
    left_block, right_block = (tile[name][0].as_py() for name in TILE_KEYS)
    vectors = _rescale_vectors(to_padded_matrix(tile["vector"]))
    norms = np.linalg.norm(vectors, axis=1)
    left_idx = np.flatnonzero((block == left_block) & ~is_replica)
    right_idx = np.flatnonzero(block == right_block)
    right_vectors = vectors[right_idx].T
    degrees = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for left_batch in np.split(
        left_idx, range(_VECTOR_BATCH_SIZE, len(left_idx), _VECTOR_BATCH_SIZE)
    ):
        cosines = (
            vectors[left_batch]
            @ right_vectors
            / np.outer(norms[left_batch], norms[right_idx])
        )
        row, column = np.nonzero(cosines >= threshold)
        left, right = left_batch[row], right_idx[column]
        is_unique_pair = (
            (left_block != right_block) | is_replica[right] | (left < right)
        )
        left = left[is_unique_pair]
        right = right[is_unique_pair]
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        union_sets(roots, left, right)
    return pa.table({"id": ids, "root": ids[roots], "links": degrees}).filter(
        degrees > 0
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rescale by powers of two to keep squares in floating-point range, preserving cosines."""
    return np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1]
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
