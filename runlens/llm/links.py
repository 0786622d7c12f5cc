"""Pairwise comparison within groups of any size, tiled to bound the work per task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from runlens.llm.batches import to_record_batch
from runlens.session import as_work_table

EDGE_SCHEMA = "source long, target long"
TILE_KEYS = ("low_block", "high_block")


def assign_tiles(
    members: DataFrame, keys: Sequence[str], weight: Column, block_weight: int
) -> DataFrame:
    """Assign the members (`id`, `guest`) of each group to tiles of at most two blocks.

    Every pair in a group shares a tile, unless both have the `guest` flag set. A group weighing up
    to `block_weight` forms a single tile. A heavier group is salted into blocks of about that
    weight, with guests and non-guests (hosts) in separate blocks, and each tile is a pair of
    blocks. The work is therefore linear for a group with many guests and few hosts.

    The result is explicitly repartitioned by tile. Otherwise Spark would reuse the partitioning of
    the join on the group keys when grouping by tile, sending all of a skewed group to one task.
    """
    host_weight = F.sum(when(col("guest"), 0).otherwise(weight))
    guest_weight = F.sum(when(col("guest"), weight).otherwise(0))
    skewed_groups = as_work_table(
        members.groupBy(*keys)
        .agg(
            (host_weight / block_weight).alias("hosts"),
            (guest_weight / block_weight).alias("guests"),
        )
        .filter("hosts + guests > 1")
        .selectExpr(*keys, "ceil(hosts) AS host_blocks", "ceil(guests) AS guest_blocks")
    )
    block_expr = """CASE WHEN host_blocks IS NULL THEN 0L
        WHEN guest THEN host_blocks + pmod(xxhash64(id), guest_blocks)
        ELSE pmod(xxhash64(id), host_blocks) END"""
    n_partners = "coalesce(host_blocks + if(guest, 0, guest_blocks), 1)"
    return (
        members.join(skewed_groups, list(keys), "left")
        .filter(f"{n_partners} > 0")
        .selectExpr(
            "*",
            f"{block_expr} AS block",
            f"explode(sequence(0L, {n_partners} - 1)) AS partner",
        )
        .selectExpr(
            "*",
            "least(block, partner) low_block",
            "greatest(block, partner) high_block",
        )
        .drop("host_blocks", "guest_blocks", "partner")
        .repartition(*keys, *TILE_KEYS)
    )


def build_spanning_edges(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Connect each non-root node to its root, preserving connectivity without listing all pairs."""
    non_root = roots != np.arange(len(roots))
    return to_record_batch(ids[roots[non_root]], ids[non_root])
