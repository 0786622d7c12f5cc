"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998), in built-in functions.

Every shard bids for a record with a hash of the record's key and its own number, and the highest
bid wins. A bid does not depend on the other shards. So adding a shard moves records only into it,
removing one moves only its own records, and a new weight moves only records to or from that shard.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    lit,
    log,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from runlens.llm.batches import unique_column_name
from runlens.operators.relational import broadcast_if_small
from runlens.session import as_work_table

# Shard number -> weight. A shard's expected share of the keys is its share of the weight.
Weights = Mapping[int, float]


def equal_weights(shards: int) -> dict[int, float]:
    """Shards 0 to `shards - 1`, all of the same weight."""
    return dict.fromkeys(range(shards), 1.0)


def shard_for_key(key: Column, weights: Weights) -> Column:
    """The shard that wins `key`.

    Keys count by their text, so widening a key's type moves nothing. Null is a key like any
    other. A shard of weight zero wins nothing, and equal bids go to the higher shard.
    """
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )
    bidders = ", ".join(
        f"struct({shard:d} AS shard, {float(weight)!r}D AS weight)"
        for shard, weight in weights.items()
        if weight
    )

    def bid(bidder: Column) -> Column:
        draw = shiftrightunsigned(xxhash64(key.cast("string"), bidder["shard"]), 12)
        uniform = (draw + 0.5) / 2.0**52
        height = -bidder["weight"] / log(uniform)
        return struct(height.alias("height"), bidder["shard"].alias("shard"))

    return array_max(transform(expr(f"array({bidders})"), bid))["shard"]


def assign_shards(
    rows: DataFrame, key: str, weights: Weights, name: str = "shard"
) -> DataFrame:
    """Every row with its shard in the column `name`, which replaces one of that name.

    Nothing is shuffled. Rows with the same key, repeated ones included, share a shard.
    """
    return rows.withColumn(name, shard_for_key(col(key), weights))


def find_reassigned_rows(
    rows: DataFrame, key: str, before: Weights, after: Weights
) -> DataFrame:
    """The rows that a change of shards or weights moves, with `from_shard` and `to_shard`."""
    shards = {
        "from_shard": shard_for_key(col(key), before),
        "to_shard": shard_for_key(col(key), after),
    }
    return rows.withColumns(shards).filter("from_shard != to_shard")


def with_slots(
    sharded: DataFrame, identity: Sequence[str], buckets: int = 256
) -> DataFrame:
    """Add `slot`, which numbers the rows of each `shard` from 0 in a repeatable shuffled order.

    No task sorts a whole shard: a hash of the `identity` columns cuts it into `buckets`, which are
    numbered on their own and shifted by the sizes of those before. Name enough columns to tell the
    rows of a hot key apart. Rows that tie in all of them get neighbouring slots in any order.
    """
    bucket = unique_column_name(sharded, "bucket")
    first = unique_column_name(sharded, "first_slot")
    bucketed = sharded.withColumn(bucket, pmod(xxhash64(*identity), lit(buckets)))
    earlier = F.sum("count").over(Window.partitionBy("shard").orderBy(bucket)) - col(
        "count"
    )
    sizes = bucketed.groupBy("shard", bucket).count()
    firsts = as_work_table(sizes.select("shard", bucket, earlier.alias(first)))
    place = row_number().over(Window.partitionBy("shard", bucket).orderBy(*identity))
    return (
        bucketed.join(broadcast_if_small(firsts), ["shard", bucket])
        .withColumn("slot", col(first) + place - 1)
        .drop(bucket, first)
    )


def write_shards(slotted: DataFrame, folder: str) -> None:
    """Write a new folder with one subfolder per shard, whose files hold ranges of its slots."""
    slotted.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)
