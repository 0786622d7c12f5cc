"""Helpers shared by both packers: tokenize text into pieces and batch them in bounded windows."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from runlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    change_mask,
    flatten_values,
    lengths_to_offsets,
    concat_ranges,
)
from runlens.llm.batches import to_record_batch, iter_batch_slices, unique_column_name
from runlens.llm.bpe import codec_factory
from runlens.llm.vocabulary import Vocabulary

PIECE_SCHEMA = "doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary"

# Each window wastes about half a sequence, which is negligible over a few thousand pieces.
PIECES_PER_WINDOW = 4096

# Packs a window into sequences numbered from the given id; returns the rows and sequence count.
Packer = Callable[[pa.RecordBatch, int], tuple[pa.RecordBatch, int]]


def tokenize_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    max_length: int,
    eos_token_id: int,
    prompt: str | None = None,
    id_type: str | None = None,
) -> DataFrame:
    """Tokenize (`doc_id`, `text`) rows, append `eos_token_id`, and split any over `max_length`.

    Each token belongs to exactly one piece. `start` is the piece's token offset in the document,
    and `ids` holds the token ids as raw `id_type` values (by default the narrowest type that fits).
    For instruction data, `prompt` names a column whose tokens are prepended and excluded from the
    loss; only the last `loss_tokens` tokens of a piece contribute to it. A null text or prompt is
    treated as empty, so every row yields at least one piece, even with a null or duplicate id.
    """
    create_codec = codec_factory(documents.sparkSession, vocabulary)
    id_type = id_type or vocabulary.id_type
    if max_length < 1 or not 0 <= eos_token_id <= np.iinfo(id_type).max:
        raise ValueError(
            f"max_length must be positive and end_id must fit the type {id_type}"
        )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = create_codec()
        for batch in iter_batch_slices(batches, "text"):
            prompt_ids = codec.encode(batch["prompt"])
            eos_ids = to_list_array(
                np.full(len(batch), eos_token_id, np.int32), np.arange(len(batch) + 1)
            )
            ids, doc_tokens = _concat_token_ids(
                prompt_ids, codec.encode(batch["text"]), eos_ids
            )
            piece_counts = -(-doc_tokens // max_length)
            row_idx = np.repeat(np.arange(len(batch)), piece_counts)
            starts = concat_ranges(0, piece_counts) * max_length
            lengths = np.minimum(doc_tokens[row_idx] - starts, max_length)
            loss_tokens = np.clip(
                starts + lengths - prompt_ids.value_lengths().to_numpy()[row_idx],
                0,
                lengths,
            )
            id_bytes = to_binary_array(ids.astype(id_type), lengths_to_offsets(lengths))
            yield to_record_batch(
                batch["doc_id"].take(row_idx),
                starts,
                lengths,
                loss_tokens,
                doc_tokens[row_idx],
                id_bytes,
            )

    prompt_col = (col(prompt) if prompt else lit("")).alias("prompt")
    return documents.select(col("doc_id").cast("long"), "text", prompt_col).mapInArrow(
        tokenize_batches, PIECE_SCHEMA
    )


def estimate_lane_count(documents: DataFrame) -> int:
    """Estimate the number of lanes (hash buckets) needed for about one window of pieces each."""
    return max(1, math.ceil(2 * documents.count() / PIECES_PER_WINDOW))


def pack_in_windows(
    pieces: DataFrame,
    key_cols: Sequence[str],
    num_lanes: int,
    schema: StructType | str,
    pack: Packer,
) -> DataFrame:
    """Hash-partition pieces into lanes by `key_cols`, and pack each lane one window at a time.

    Hashing mixes sources and spreads a long document's pieces across lanes. Each lane is sorted, so
    the result is deterministic regardless of input partitioning or task retries. Lanes are streamed
    and can be any size. Sequence ids in a lane start at the lane id times 2^32.
    """

    def pack_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lane_id, lane_batches in groupby(
            _split_batches_by_lane(batches), key=lambda item: item[0]
        ):
            next_id = lane_id << 32
            for window in _iter_windows(batch for _, batch in lane_batches):
                packed_batch, num_sequences = pack(window, next_id)
                next_id += num_sequences
                yield packed_batch

    lane_col = unique_column_name(pieces, "lane")
    bucketed_df = pieces.select(
        pmod(xxhash64(*key_cols), lit(num_lanes)).alias(lane_col), "*"
    )
    sorted_df = bucketed_df.repartition(lane_col).sortWithinPartitions(
        lane_col, *key_cols
    )
    return sorted_df.mapInArrow(pack_lanes, schema)


def _concat_token_ids(*columns: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the columns row-wise and return the flattened ids and token count per row."""
    row_major_order = (
        np.arange(len(columns) * len(columns[0])).reshape(len(columns), -1).T.ravel()
    )
    ids, offsets = flatten_values(pa.concat_arrays(columns).take(row_major_order))
    return ids, np.diff(offsets[:: len(columns)])


def _split_batches_by_lane(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        lane_ids = batch.column(0).to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(change_mask(lane_ids)), len(batch)]
        ):
            yield int(lane_ids[start]), batch.remove_column(0).slice(start, end - start)


def _iter_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) > PIECES_PER_WINDOW:
            combined = pa.concat_batches(buffer)
            yield combined.slice(0, PIECES_PER_WINDOW)
            buffer = [combined.slice(PIECES_PER_WINDOW)]
    yield pa.concat_batches(buffer)
