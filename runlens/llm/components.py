"""Connected components by graph contraction, with a local union-find in each task.

Each task runs union-find on its edges and labels every set with its minimum-hash member. When a
node gets different labels in different tasks, edges between those labels form a much smaller graph
for the next iteration. The hash is reseeded each iteration, so even a long chain shrinks by a
constant factor.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, collect_set

from runlens.llm.arrays import mix_hashes, union_sets
from runlens.llm.batches import to_record_batch
from runlens.session import as_work_table

EDGE_BATCH_SIZE = 1 << 20


def label_components(edges: DataFrame, at_once: int = EDGE_BATCH_SIZE) -> DataFrame:
    """Return each node `id` in `edges` (`source`, `target`) with its component label as `name`."""
    edges, levels = as_work_table(edges), []
    for seed in count():
        local_labels = _label_local_components(edges, seed, at_once)
        # A node gets one label for each batch of up to `at_once` edges that it appears in.
        label_sets = local_labels.groupBy("id").agg(collect_set("name").alias("all"))
        level = as_work_table(label_sets.withColumn("name", array_min("all")))
        levels.append(level.select("id", "name"))
        edges = level.selectExpr(
            "name AS source", "explode(array_remove(all, name)) AS target"
        )
        if edges.isEmpty():
            break
    final_labels = levels.pop()
    for level in reversed(levels):
        joined = level.join(final_labels.toDF("name", "final"), "name", "left")
        final_labels = joined.selectExpr("id", "coalesce(final, name) AS name")
    return final_labels


def label_components_by_min_id(
    edges: DataFrame, at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return each node `id` in `edges` with the minimum id in its component as `component_id`."""
    labels = as_work_table(label_components(edges, at_once))
    min_ids = as_work_table(
        labels.groupBy("name").agg(F.min("id").alias("component_id"))
    )
    return labels.join(min_ids, "name").select("id", "component_id")


def _label_local_components(edges: DataFrame, seed: int, at_once: int) -> DataFrame:
    def label_batch(endpoints: np.ndarray) -> pa.RecordBatch:
        # The hash is a bijection, so indexing the distinct hashes also indexes the distinct ids.
        hashes = mix_hashes(
            mix_hashes(endpoints.view(np.uint64), np.uint64(seed)), np.uint64(0)
        )
        _, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        ids = endpoints.ravel()[first_indices]
        roots = np.arange(len(first_indices))
        union_sets(roots, *inverse.reshape(2, -1))
        return to_record_batch(ids, ids[roots])

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [batch["source"].to_numpy(), batch["target"].to_numpy()]]
            )
            while buffer.shape[1] > at_once:
                yield label_batch(buffer[:, :at_once])
                buffer = buffer[:, at_once:]
        yield label_batch(buffer)

    return edges.mapInArrow(label_partition, "id long, name long")
