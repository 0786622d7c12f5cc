from collections import Counter

import pytest
from pyspark.sql.functions import col

from runlens.llm import sharding
from tests.llm.brute_force import index_by_first_column


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {0: 1, 1: 3, 5: 4, 9: 0}
    shard_sizes = index_by_first_column(
        sharding.assign_shards(spark.range(16_000), "id", weights)
        .groupBy("shard")
        .count()
    )
    assert {shard: size for shard, (size,) in shard_sizes.items()} == pytest.approx(
        {0: 2000, 1: 6000, 5: 8000}, rel=0.08
    )


@pytest.mark.parametrize(
    ("change", "column", "share"),
    [
        ({4: 1}, "to_shard", 1 / 5),
        ({3: 0}, "from_shard", 1 / 4),
        ({3: 3}, "to_shard", 1 / 4),
    ],
)
def test_weight_change_causes_minimal_reassignment(spark, change, column, share):
    old_weights = sharding.equal_weights(4)
    reassigned_rows = sharding.find_reassigned_rows(
        spark.range(10_000), "id", old_weights, old_weights | change
    ).collect()
    assert {row[column] for row in reassigned_rows} == set(change)
    assert len(reassigned_rows) == pytest.approx(10_000 * share, rel=0.08)


def test_shard_assignment_is_independent_of_key_type(spark):
    weights = sharding.equal_weights(7)
    shard_columns = [
        sharding.shard_for_key(col("id").cast(dtype), weights)
        for dtype in ("int", "long", "string")
    ]
    assert all(
        len(set(row)) == 1 for row in spark.range(50).select(shard_columns).collect()
    )


def test_null_and_duplicate_keys_get_contiguous_slots(spark, many_partitions, tmp_path):
    source_df = spark.range(300).selectExpr(
        "nullif(id % 40, 0) AS key", "'x' AS shard", "7 AS bucket"
    )
    sharded_df = sharding.assign_shards(source_df, "key", sharding.equal_weights(3))
    slotted_df = sharding.with_slots(sharded_df, ["key"], buckets=4)
    sharding.write_shards(slotted_df, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    shard_sizes = Counter(row.shard for row in rows)
    assert shard_sizes.total() == 300 and {row.bucket for row in rows} == {7}
    assert len({(row.key, row.shard) for row in rows}) == 40
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    }
    assert sharding.with_slots(sharded_df.limit(0), ["key"]).collect() == []


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="Weights"):
        sharding.assign_shards(spark.range(1), "id", weights)
