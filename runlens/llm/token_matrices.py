"""Fixed-length token id matrices for training, packed by best-fit decreasing (Ding et al., 2024).

Each output row holds one packed sequence, which is one row of the matrices:

- `input_ids`: raw little-endian token ids, padded to the sequence length;
- `position_ids`: raw positions that restart at 0 with every segment, and are 0 in the padding;
- `cu_seqlens`: 0 and the end offset of each segment, as variable-length attention kernels expect;
- `doc_ids` and `doc_starts`: each segment's source document and offset, for reconstructing texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from runlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from runlens.llm.batches import to_record_batch
from runlens.llm.pieces import (
    estimate_lane_count,
    pack_in_windows,
    tokenize_into_pieces,
)
from runlens.llm.vocabulary import Vocabulary

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, input_ids binary, position_ids binary,"
    " cu_seqlens array<int>, doc_ids array<long>, doc_starts array<long>"
)


@dataclass(frozen=True)
class MatrixLayout:
    """The sequence length and dtypes needed to view the binary columns as matrices."""

    length: int
    id_type: str
    position_type: str


def pack_matrices(
    documents: DataFrame, vocabulary: Vocabulary, eos_id: int, length: int = 2048
) -> DataFrame:
    """Tokenize each (`doc_id`, `text`), append `eos_id` and pack into sequences padded with that id.

    A text is split only if it exceeds `length`, and is never truncated. A null or empty text yields
    a segment containing only `eos_id`. Rows with null or duplicate ids are packed like any other,
    and pieces of equal length are packed in id order. Other columns are ignored, and empty input
    produces no sequences.
    """
    layout = MatrixLayout(
        length, vocabulary.id_type, "<u2" if length <= 1 << 16 else "<u4"
    )

    def pack_window(
        window: pa.RecordBatch, first_sequence_id: int
    ) -> tuple[pa.RecordBatch, int]:
        sequence_indices = best_fit_decreasing(window["length"].to_numpy(), length)
        batch = _build_matrix_batch(
            window, sequence_indices, first_sequence_id, layout, eos_id
        )
        return batch, len(batch)

    pieces = tokenize_into_pieces(documents, vocabulary, length, eos_id).drop(
        "loss_tokens", "doc_tokens"
    )
    key_columns = ["doc_id", "start", "ids"]
    packed_df = pack_in_windows(
        pieces,
        key_columns,
        estimate_lane_count(documents),
        SEQUENCE_SCHEMA,
        pack_window,
    )
    return packed_df.withMetadata("input_ids", vars(layout))


def write_matrices(packed_df: DataFrame, path: str) -> DataFrame:
    """Write the sequences and their layout to a new Parquet directory and read them back."""
    options = {"compression": "zstd", "parquet.block.size": str(16 << 20)}
    packed_df.write.options(**options).parquet(path)
    return packed_df.sparkSession.read.parquet(path)


def get_layout(packed_df: DataFrame) -> MatrixLayout:
    """Read the layout from the column metadata, which survives a Parquet round trip."""
    return MatrixLayout(**packed_df.schema["input_ids"].metadata)


def to_matrices(
    batch: pa.RecordBatch, layout: MatrixLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a batch of sequences to token id and position matrices for a data loader."""
    ids, positions = (
        flatten_bytes(batch[name])[0] for name in ("input_ids", "position_ids")
    )
    return (
        ids.view(layout.id_type).reshape(-1, layout.length),
        positions.view(layout.position_type).reshape(-1, layout.length),
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, placing items longest first into the fullest bin they fit in."""
    bins = np.empty(len(lengths), np.int64)
    num_bins = 0
    tree = _BinCapacityTree(capacity)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        if remaining := tree.tightest(length):
            bin_id = tree.take(remaining)
        else:
            bin_id = num_bins
            remaining = capacity
            num_bins = num_bins + 1
        tree.put(remaining - length, bin_id)
        bins[item] = bin_id
    return bins


class _BinCapacityTree:
    """Open bins indexed by remaining capacity, backed by a range-maximum segment tree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._nodes = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def tightest(self, length: int) -> int:
        """Return the smallest remaining capacity that fits `length`, or 0 if no bin has enough."""
        if self._nodes[1] < length:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._nodes[2 * node] < length)
        return self._nodes[node]

    def take(self, remaining: int) -> int:
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_id

    def put(self, remaining: int, bin_id: int) -> None:
        self._bins.setdefault(remaining, []).append(bin_id)
        self._set(remaining, remaining)

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._nodes[node] != value:
            self._nodes[node] = value
            value = max(value, self._nodes[node ^ 1])
            node = node // 2


def _build_matrix_batch(
    pieces: pa.RecordBatch,
    sequence_indices: np.ndarray,
    first_sequence_id: int,
    layout: MatrixLayout,
    pad_id: int,
) -> pa.RecordBatch:
    pieces = pieces.take(np.argsort(sequence_indices, kind="stable"))
    lengths = pieces["length"].to_numpy()
    segment_counts = np.bincount(sequence_indices)
    first_piece = lengths_to_offsets(segment_counts)
    piece_offsets = lengths_to_offsets(lengths)
    first_token = piece_offsets[first_piece]
    token_counts = np.diff(first_token)

    token_mask = np.arange(layout.length) < token_counts[:, None]
    ids = np.full(token_mask.shape, pad_id, layout.id_type)
    ids[token_mask] = flatten_bytes(pieces["ids"])[0].view(layout.id_type)
    position_range = np.arange(layout.length, dtype=layout.position_type)
    positions = np.zeros(token_mask.shape, layout.position_type)
    positions[token_mask] = np.concatenate(
        [position_range[:length] for length in lengths]
    )

    cu_seqlens = piece_offsets[concat_ranges(first_piece[:-1], segment_counts + 1)]
    cu_seqlens -= np.repeat(first_token[:-1], segment_counts + 1)
    row_offsets = np.arange(len(segment_counts) + 1) * layout.length
    return to_record_batch(
        first_sequence_id + np.arange(len(segment_counts)),
        token_counts,
        to_binary_array(ids.ravel(), row_offsets),
        to_binary_array(positions.ravel(), row_offsets),
        to_list_array(
            cu_seqlens.astype(np.int32), lengths_to_offsets(segment_counts + 1)
        ),
        to_list_array(pieces["doc_id"], first_piece),
        to_list_array(pieces["start"], first_piece),
    )
