"""Vector bin packing of training examples using the dot-product heuristic.

A sequence of instruction data has three resource constraints: tokens use memory, segments use
attention metadata, and loss tokens use output logits. Following Panigrahy et al. (2011), each
sequence is filled greedily with the example whose demand vector has the largest dot product with
the remaining capacity. This tends to pair long prompts with long responses.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from runlens.llm.batches import PassthroughColumns, to_record_batch
from runlens.llm.pieces import estimate_lane_count, pack_in_windows


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one packed sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be positive")

    @property
    def longest_piece(self) -> int:
        """The maximum example length that fits regardless of its number of loss tokens."""
        return min(self.tokens, self.loss_tokens)


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits,
    key_columns: Sequence[str] = ("doc_id", "start"),
    lanes: int | None = None,
) -> DataFrame:
    """Assign each example (`length`, `loss_tokens`) a `sequence_id` and an `offset` in that sequence.

    Offsets are contiguous from 0. All columns and rows are preserved, including duplicate rows, and
    the two added columns replace any of the same name. Null or negative demands are treated as 0. An
    example that exceeds a limit gets its own sequence; `tokenize_into_pieces` splits texts to prevent
    this. Ties are broken by `key_columns` order. Pass `lanes` to avoid counting the rows.
    """
    passthrough = PassthroughColumns(
        examples, "length", "sequence_id long, offset long"
    )
    inputs = passthrough.inputs.drop(passthrough.inputs.columns[0])
    aliases = dict(
        zip(examples.drop("sequence_id", "offset").columns, inputs.columns, strict=True)
    )
    demand_columns = [aliases["length"], aliases["loss_tokens"]]
    capacity = np.array(astuple(limits))

    def pack_window(
        window: pa.RecordBatch, first_sequence_id: int
    ) -> tuple[pa.RecordBatch, int]:
        tokens, loss_tokens = (
            window[name].fill_null(0).to_numpy().clip(0) for name in demand_columns
        )
        demands = np.array([tokens, np.ones_like(tokens), loss_tokens], np.int64)
        sequence_indices, offsets = dot_product_packing(demands, capacity)
        return (
            to_record_batch(
                *window.columns, first_sequence_id + sequence_indices, offsets
            ),
            int(sequence_indices.max()) + 1,
        )

    sort_columns = [*(aliases[name] for name in key_columns), *demand_columns]
    packed_df = pack_in_windows(
        inputs,
        sort_columns,
        lanes or estimate_lane_count(examples),
        passthrough.schema,
        pack_window,
    )
    return passthrough.restore(packed_df)


def dot_product_packing(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin id of each column of `demands`, and its offset along the bin's first resource.

    Resources are normalized by capacity and weighted by their overall demand across all items.
    """
    num_items = demands.shape[1]
    normalized_demands = demands / capacity[:, None]
    weighted_demands = (
        normalized_demands * (normalized_demands.mean(axis=1) / capacity)[:, None]
    )
    bins = np.empty(num_items, np.int64)
    offsets = np.zeros(num_items, np.int64)
    pending = (demands <= capacity[:, None]).all(axis=0)
    num_bins = num_items - np.count_nonzero(pending)
    bins[~pending] = np.arange(num_bins)
    while pending.any():
        remaining, fits = capacity, pending
        while fits.any():
            item = np.where(fits, remaining @ weighted_demands, -1).argmax()
            bins[item], offsets[item], pending[item] = (
                num_bins,
                capacity[0] - remaining[0],
                False,
            )
            remaining = remaining - demands[:, item]
            fits = pending & (demands <= remaining[:, None]).all(axis=0)
        num_bins += 1
    return bins, offsets
