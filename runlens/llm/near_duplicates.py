"""Near-duplicate detection with bottom-k MinHash sketches, verified on the full shingle sets.

1. Hash all shingles in one pass and keep each document's k smallest hashes. Deduplicate documents
   with identical shingle sets.
2. Apply prefix filtering: index each sketch under just enough of its rarest values that any two
   sketches with sufficient overlap share a posting list. This avoids long lists for common
   shingles.
3. Group sketches that may have sufficient overlap into candidate clusters.
4. Within each cluster, filter pairs by the sketch of their union, then verify them with the exact
   Jaccard similarity.

Only connectivity matters, so tasks return spanning trees instead of all pairs. Members of a skewed
posting list or cluster are first compared with its leader. Those that match are connected through
the leader, so comparisons between them are skipped.
"""

from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from runlens.llm.arrays import (
    to_list_array,
    change_mask,
    flatten_values,
    lengths_to_offsets,
    concat_ranges,
    union_sets,
)
from runlens.llm.batches import (
    BatchTransform,
    to_record_batch,
    iter_batch_slices,
    unique_column_name,
)
from runlens.llm.components import label_components, label_components_by_min_id
from runlens.llm.links import EDGE_SCHEMA, TILE_KEYS, build_spanning_edges, assign_tiles
from runlens.llm.shingles import Similarity, compute_shingle_sets
from runlens.operators.ordering import top_n_per_group
from runlens.operators.relational import broadcast_if_small
from runlens.session import as_work_table

# When sizing blocks, this many shingles count as one document.
_SHINGLES_PER_UNIT = 1024

# (batch of complete tiles, mask of rows that start a tile) -> union-find root of each row.
TileClusterer = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]


def find_near_duplicates(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    k: int = 64,
    miss_rate: float = 1e-6,
    block_size: int = 512,
) -> DataFrame:
    """Cluster documents connected by edges with a Jaccard similarity of at least `threshold`.

    Returns one row per `doc_id` with `n_shingles` (its shingle set size), `component_id` (the
    minimum id in its connected component) and `kept` (whether it has that minimum id).

    There are no false positive edges, barring 64-bit hash collisions. A pair exactly at the
    threshold is missed with probability below `miss_rate`, and more similar pairs far less often.
    Texts that are null or contain no words match nothing. Rows with a null id are dropped; for
    duplicate ids, the largest shingle set is used. Other columns are ignored. `block_size` bounds
    the work per task and never affects the result.
    """
    similarity = Similarity.of(threshold, k, miss_rate)
    texts = documents.selectExpr("CAST(doc_id AS BIGINT) AS id", "text").filter(
        "id IS NOT NULL"
    )
    sketches = as_work_table(_compute_sketches(texts, words, similarity))
    deduped = as_work_table(
        _deduplicate_by_key(sketches.filter("size > 0"), "digest", "id")
    )

    indexed = _with_blocking_keys(deduped)
    clusters = label_components(_find_candidate_edges(indexed, similarity, block_size))
    members = as_work_table(
        clusters.join(indexed.select("id", "digest", "typicality"), "id")
    )
    candidates = texts.join(broadcast_if_small(members), "id")
    edges = _verify_candidates(candidates, words, similarity, block_size)

    groups = deduped.select("id", "digest").join(
        label_components_by_min_id(edges), "id", "left"
    )
    component_id = coalesce("component_id", "id", "doc_id").alias("component_id")
    return (
        sketches.selectExpr("id AS doc_id", "size AS n_shingles", "digest")
        .join(groups, "digest", "left")
        .select("doc_id", "n_shingles", component_id)
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the lowest-id document of each near-duplicate cluster, with all its columns.

    All rows with a null id are kept. For duplicate ids, the row with the longest text is kept.
    """
    duplicates = (
        find_near_duplicates(documents, words, threshold)
        .filter("NOT kept")
        .select("doc_id")
    )
    row_number_col = unique_column_name(documents, "copy")
    longest_first = Window.partitionBy("doc_id").orderBy(
        desc(octet_length("text")), "text"
    )
    return (
        documents.filter("doc_id IS NOT NULL")
        .withColumn(row_number_col, row_number().over(longest_first))
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
        .join(duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti")
        .union(documents.filter("doc_id IS NULL"))
    )


def _map_text_column(
    df: DataFrame, added_ddl: str, transform: BatchTransform
) -> DataFrame:
    """Replace the `text` column with the output of `transform`, whose schema is `added_ddl`."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, "text"):
            yield to_record_batch(
                *batch.drop_columns("text").columns, *transform(batch["text"])
            )

    return df.mapInArrow(
        map_batches, f"{df.drop('text').schema.toNullable().toDDL()}, {added_ddl}"
    )


def _hash_shingle_sets(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(hashes[start:end]) for start, end in pairwise(offsets)]
    )


def _compute_sketches(
    texts: DataFrame, words: int, similarity: Similarity
) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list:
        hashes, offsets = compute_shingle_sets(batch, words)
        sizes = np.diff(offsets)
        lengths = sizes.clip(0, similarity.k)
        min_hashes = hashes[concat_ranges(offsets[:-1], lengths)]
        bitmaps = similarity.bitmaps(min_hashes, lengths)
        return [
            sizes,
            _hash_shingle_sets(hashes, offsets),
            similarity.least_overlap(sizes),
            to_list_array(min_hashes, lengths_to_offsets(lengths)),
            to_list_array(
                bitmaps.ravel(), np.arange(len(sizes) + 1) * bitmaps.shape[1]
            ),
        ]

    schema = (
        "size long, digest binary, overlap long, sketch array<long>, bitmap array<long>"
    )
    return _deduplicate_by_key(
        _map_text_column(texts, schema, sketch_batch), "id", desc("size"), "digest"
    )


def _deduplicate_by_key(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Keep the first row per key, deduplicating within each task before the shuffle."""
    return top_n_per_group(df, [key], order_by, 1).drop("position")


def _with_blocking_keys(sketches: DataFrame) -> DataFrame:
    """Keep the sketches that could have a match and add their blocking keys as `groups`.

    `typicality` increases with the document frequency of a sketch's values, so it is highest for
    the original of many edited copies.
    """
    postings = sketches.select("id", explode("sketch").alias("value"))
    shared_counts = as_work_table(postings.groupBy("value").count().filter("count > 1"))
    rarest_first = sort_array(collect_list(struct("count", "value")))["value"]
    return as_work_table(
        postings.join(shared_counts, "value")
        .groupBy("id")
        .agg(
            rarest_first.alias("shared"),
            F.sum(floor(log2("count"))).alias("typicality"),
        )
        .join(sketches, "id")
        .filter("size(shared) >= overlap")
        .withColumn(
            "groups", expr("slice(shared, 1, CAST(size(shared) - overlap + 1 AS INT))")
        )
        .drop("shared", "sketch")
    )


def _find_candidate_edges(
    indexed: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Return edges connecting all sketches with sufficient overlap, plus a few false positives."""
    bit_diffs = "transform(bitmap, (word, i) -> bit_count(word ^ leader.bitmap[i]))"
    is_close = expr(
        f"aggregate({bit_diffs}, 0, (total, bits) -> total + bits)"
        f" <= least(size, {similarity.k}) + least(leader.size, {similarity.k})"
        " - 2 * greatest(overlap, leader.overlap)"
    )
    # `guest` rows are not compared with each other, so each must pass both the size filter and
    # the bitmap filter that connect it to the leader.
    size_cols = ("size", "leader.size")
    matches_leader = (
        similarity.reached(least(*size_cols), greatest(*size_cols)) & is_close
    )

    def cluster_tiles(tiles: pa.RecordBatch, start_mask: np.ndarray) -> np.ndarray:
        return _cluster_by_overlap(tiles, np.cumsum(start_mask), similarity)

    return _find_edges_within_groups(
        indexed.drop("digest"), lit(1), block_size, matches_leader, cluster_tiles
    )


def _verify_candidates(
    candidates: DataFrame, words: int, similarity: Similarity, block_size: int
) -> DataFrame:
    """Return spanning edges, verified by exact Jaccard similarity, within each cluster (`name`)."""

    def shingle_batch(batch: pa.Array) -> list:
        hashes, offsets = compute_shingle_sets(batch, words)
        return [
            np.diff(offsets),
            _hash_shingle_sets(hashes, offsets),
            to_list_array(hashes, offsets),
        ]

    shingle_sets = as_work_table(
        _map_text_column(
            candidates,
            "size long, own_digest binary, hashes array<long>",
            shingle_batch,
        )
        .filter("digest = own_digest")
        .select("id", array("name").alias("groups"), "typicality", "size", "hashes")
    )
    n_common = size(array_intersect("hashes", "leader.hashes")).cast("long")
    matches_leader = similarity.reached(
        n_common, col("size") + col("leader.size") - n_common
    )

    def cluster_tiles(tiles: pa.RecordBatch, start_mask: np.ndarray) -> np.ndarray:
        return _cluster_by_jaccard(tiles, np.flatnonzero(start_mask), similarity)

    weight = ceil(col("size") / _SHINGLES_PER_UNIT)
    return _find_edges_within_groups(
        shingle_sets, weight, block_size, matches_leader, cluster_tiles
    )


def _find_edges_within_groups(
    nodes: DataFrame,
    weight: Column,
    block_size: int,
    matches_leader: Column,
    cluster_tiles: TileClusterer,
) -> DataFrame:
    """Return spanning edges among matching nodes that share a blocking key in `groups`.

    In a skewed group, the node with the highest `typicality` is the `leader`. Other nodes that
    satisfy `matches_leader` are flagged as `guest`: they are compared with the leader and all other
    non-guest nodes, but not with each other.
    """
    members = nodes.withColumn("group", explode("groups")).drop("groups")
    skewed_groups = as_work_table(
        members.groupBy("group")
        .agg(
            F.max(struct("typicality", "id"))["id"].alias("id"),
            F.sum(weight).alias("weight"),
        )
        .filter(col("weight") > block_size)
    )
    leader = struct(*nodes.drop("groups").columns).alias("leader")
    leaders = as_work_table(
        nodes.join(broadcast_if_small(skewed_groups), "id").select("group", leader)
    )
    is_guest = when(col("leader.id") != col("id"), matches_leader).otherwise(False)
    members = members.join(leaders, "group", "left").withColumn("guest", is_guest)
    tile_keys = ["group", *TILE_KEYS]

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, start_mask in _rebatch_by_tile(batches, tile_keys):
            yield build_spanning_edges(
                tiles["id"].to_numpy(), cluster_tiles(tiles, start_mask)
            )

    return (
        assign_tiles(
            members.drop("leader", "typicality"), ["group"], weight, block_size
        )
        .drop("guest", "block")
        .sortWithinPartitions(*tile_keys, "size", "id")
        .mapInArrow(emit_edges, EDGE_SCHEMA)
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to tile boundaries, yielding each with a mask of tile start rows."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        start_mask = change_mask(*(batch[key].to_numpy() for key in keys))
        last_start = np.flatnonzero(start_mask).max(initial=0)
        remainder = [batch.slice(last_start)]
        if last_start:
            yield batch.slice(0, last_start), start_mask[:last_start]
    for tile in filter(len, remainder):
        yield tile, np.arange(len(tile)) == 0


def _cluster_by_overlap(
    rows: pa.RecordBatch, tile_ids: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Cluster each tile by sketch overlap and return the root of each row.

    Each row is compared with later rows at increasing offsets until the size filter fails.
    """
    sizes = rows["size"].to_numpy()
    overlap = rows["overlap"].to_numpy()
    bitmaps = flatten_values(rows["bitmap"])[0].view(np.uint64).reshape(len(rows), -1)
    lengths = sizes.clip(0, similarity.k)
    roots = np.arange(len(rows))
    left = np.arange(len(rows))
    for offset in count(1):
        left = left[left + offset < len(rows)]
        right = left + offset
        left = left[
            (tile_ids[left] == tile_ids[right])
            & similarity.reached(sizes[left], sizes[right])
        ]
        if not len(left):
            return roots
        src = left[roots[left] != roots[left + offset]]
        dst = src + offset
        max_hamming = (
            lengths[src] + lengths[dst] - 2 * np.maximum(overlap[src], overlap[dst])
        )
        bit_diffs = bitmaps.take(src, axis=0) ^ bitmaps.take(dst, axis=0)
        is_close = (
            np.bitwise_count(bit_diffs).sum(axis=1, dtype=np.int64) <= max_hamming
        )
        union_sets(roots, src[is_close], dst[is_close])


def _cluster_by_jaccard(
    rows: pa.RecordBatch, tile_starts: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Cluster each tile by Jaccard similarity and return the root of each row.

    Each component is traversed from one shingle set, comparing only against unvisited sets.
    """
    hashes, offsets = flatten_values(rows["hashes"])
    sizes = np.diff(offsets)
    sketches = similarity.sketch_matrix(hashes, offsets)

    def is_similar(node: int, others: np.ndarray) -> np.ndarray:
        mask = similarity.estimate_passes(sketches[node], sketches[others])
        if len(others := others[mask]):
            node_set = hashes[offsets[node] : offsets[node + 1]]
            other_sets = hashes[concat_ranges(offsets[others], sizes[others])]
            in_both = (
                node_set.take(np.searchsorted(node_set, other_sets), mode="clip")
                == other_sets
            )
            n_common = np.add.reduceat(
                in_both, lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
            )
            mask[mask.copy()] = similarity.reached(
                n_common, sizes[node] + sizes[others] - n_common
            )
        return mask

    roots = np.arange(len(rows))
    for start, end in pairwise([*tile_starts, len(rows)]):
        unvisited, stack = np.arange(start, end), []
        while len(unvisited):
            node, unvisited = (
                (stack.pop(), unvisited) if stack else (unvisited[0], unvisited[1:])
            )
            matched = is_similar(node, unvisited)
            roots[unvisited[matched]] = roots[node]
            stack.extend(unvisited[matched])
            unvisited = unvisited[~matched]
    return roots
