"""Substring deduplication across documents, using suffix arrays over a prefix-free parse.

Suffixes with a common prefix have the same first trigger, so the corpus suffix order partitions into
independent buckets. The corpus is stored once in blocks, which send two rounds of requests to them:

1. Count the occurrences of each trigger. A phrase whose trigger occurs once cannot be a duplicate,
   so unique text is never sent to a bucket.
2. Find the suffixes of the remaining phrases that share a prefix with one in an earlier document. A
   bucket does this by combining the suffix arrays of its dictionary and its parse; see `prefix_free`.

Identical phrases are merged within a block and again in transit (see `relays`), and the suffixes of
a frequent trigger are routed individually, so duplicates and boilerplate do not skew the buckets.
Hashes are used only for routing; matches are decided by comparing bytes.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct

from runlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    change_mask,
    flatten_bytes,
    lengths_to_offsets,
)
from runlens.llm.batches import PassthroughColumns, to_record_batch, iter_batch_slices
from runlens.llm.prefix_free import PrefixFreeParser, RestoreFn, compute_fingerprints
from runlens.llm.relays import (
    MESSAGE_SCHEMA,
    RequestHandler,
    RelayLevel,
    MergedRequests,
    Requests,
    compute_responses,
)
from runlens.session import as_work_table

_ADDED_COLUMNS_SCHEMA = "removed array<struct<start: long, end: long>>, kept binary"
_UNIQUE, _SHARED, _FREQUENT = range(3)
_PHRASE_BATCH_SIZE = 1 << 16
_FREQUENT_BATCH_SIZE = 1 << 13


def remove_repeats(
    documents: DataFrame,
    length: int = 50,
    text: str = "text",
    whole_characters: bool = False,
    bucket_bytes: int = 8 << 20,
    frequent: int = 4096,
    fan_in: int = 16384,
) -> DataFrame:
    """Remove substrings of `length` bytes that also occur in a document with a smaller `doc_id`.

    Adds `removed`, the maximal byte ranges of each `text` covered by such substrings, and `kept`,
    the remaining bytes. All rows and columns are preserved, except that the added columns replace
    any of the same name.

    Matches are found in the original input, may overlap and never cross document boundaries. With
    `whole_characters`, ranges are trimmed so that `kept` is valid UTF-8. Null text is treated as
    empty. Rows with the same id are not deduplicated against each other, and null ids sort last.
    Task memory scales with the longest text.

    The tuning parameters do not affect the result: there is one bucket per `bucket_bytes` of the
    corpus, about `fan_in` blocks share a bucket, and a trigger is considered frequent above
    `frequent` occurrences.
    """
    parser = PrefixFreeParser(length)
    passthrough = PassthroughColumns(documents, text, _ADDED_COLUMNS_SCHEMA)
    id_column = 1 + documents.drop("removed", "kept").columns.index("doc_id")
    blocks = as_work_table(
        passthrough.inputs.mapInArrow(_store, "block long, size long, rows binary")
    )
    num_blocks, total_bytes = blocks.agg(count("*"), F.sum("size")).first()
    level = RelayLevel(num_blocks, math.ceil((total_bytes or 0) / bucket_bytes), fan_in)

    def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_ParsedBlock]:
        for batch in batches:
            for index in range(len(batch)):
                yield _ParsedBlock(batch.slice(index, 1), id_column, parser)

    def join_responses(
        blocks_df: DataFrame,
        name: str,
        build_requests: Callable[[_ParsedBlock], Requests],
        handler: RequestHandler,
    ) -> DataFrame:
        """Add the responses to each block's requests, in request order, as column `name`."""

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in parse_blocks(batches):
                salt = xxhash.xxh3_64_intdigest(block.number.to_bytes(8))
                yield level.messages(block.number, salt, build_requests(block))

        responses = compute_responses(
            blocks_df.mapInArrow(emit_requests, MESSAGE_SCHEMA), handler, level
        )
        sorted_bodies = sort_array(collect_list(struct("receiver", "body")))[
            "body"
        ].alias(name)
        by_block = responses.groupBy(col("sender").alias("block")).agg(sorted_bodies)
        return blocks_df.join(as_work_table(by_block), "block", "left")

    def deduplicate_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            block.without_repeats(whole_characters) for block in parse_blocks(batches)
        )

    blocks = join_responses(
        blocks,
        "spread",
        _ParsedBlock.trigger_counts,
        _trigger_frequency_handler(frequent),
    )
    blocks = join_responses(
        blocks,
        "verdicts",
        lambda block: block.shared_phrases()[0],
        _earlier_occurrence_handler(parser),
    )
    return passthrough.restore(
        blocks.mapInArrow(deduplicate_blocks, passthrough.schema)
    )


class _ParsedBlock:
    """A deserialized and parsed block of documents, with the responses received so far.

    Reparsing is cheaper than storing the parse, and produces the same requests in the same order.
    """

    def __init__(
        self, block_row: pa.RecordBatch, id_column: int, parser: PrefixFreeParser
    ) -> None:
        self.number = block_row["block"][0].as_py()
        self._stored, self._parsing = block_row, parser
        self._rows = pa.ipc.open_stream(
            block_row["rows"][0].as_buffer()
        ).read_next_batch()
        ids = (
            self._rows.column(id_column)
            .cast(pa.int64())
            .fill_null(np.iinfo(np.int64).max)
        )
        self._owners = ids.to_numpy().view(np.uint64) ^ np.uint64(1 << 63)
        self._data, self._offsets = flatten_bytes(self._rows.column(0))
        self._phrases = parser.parse(self._data, self._offsets)
        self._triggers = compute_fingerprints(
            self._data, self._phrases[1], parser.window
        )

    def trigger_counts(self) -> Requests:
        """Return one request per distinct trigger, holding its count."""
        return _encode_trigger_counts(*np.unique(self._triggers, return_counts=True))

    def shared_phrases(self) -> tuple[Requests, RestoreFn]:
        """Return the records to check and a function mapping responses to a match mask per phrase."""
        chunks = list(self._parts())
        routes = np.concatenate([self._triggers[:0], *(chunk[1] for chunk in chunks)])
        records = np.vstack(
            [
                np.empty((0, self._parsing.width), np.uint8),
                *(chunk[2] for chunk in chunks),
            ]
        )
        order = np.argsort(routes, kind="stable")

        def restore(responses: np.ndarray) -> np.ndarray:
            remaining = np.empty_like(responses)
            match_masks = np.zeros(len(self._triggers), np.uint32)
            remaining[order] = responses
            for phrase_indices, chunk_routes, _, restore_fns in chunks:
                chunk_masks = remaining[: len(chunk_routes)]
                remaining = remaining[len(chunk_routes) :]
                for restore_fn in reversed(restore_fns):
                    chunk_masks = restore_fn(chunk_masks)
                match_masks[phrase_indices] = chunk_masks
            return match_masks

        return (routes[order], records[order]), restore

    def without_repeats(self, whole_characters: bool) -> pa.RecordBatch:
        """Return the block's rows with their duplicate byte ranges and remaining bytes."""
        doc_indices, starts, ends = self._covered()
        if whole_characters:
            doc_indices, starts, ends = _trim_to_character_boundaries(
                self._data, doc_indices, starts, ends
            )
        boundaries = np.concatenate(
            [[0], np.stack([starts, ends], axis=1).ravel(), [len(self._data)]]
        )
        remaining = self._data[
            np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
        ]
        range_offsets = np.searchsorted(doc_indices, np.arange(len(self._offsets)))
        kept = to_binary_array(
            remaining, self._offsets - lengths_to_offsets(ends - starts)[range_offsets]
        )
        relative_bounds = [
            starts - self._offsets[doc_indices],
            ends - self._offsets[doc_indices],
        ]
        removed = to_list_array(
            pa.StructArray.from_arrays(relative_bounds, ["start", "end"]), range_offsets
        )
        return to_record_batch(*self._rows.columns[1:], removed, kept)

    def _covered(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        match_masks = self.shared_phrases()[1](self._answers("verdicts").view("<u4"))
        matched_indices = np.flatnonzero(match_masks)
        bits = match_masks[matched_indices].astype(np.int64)
        length = self._parsing.length
        doc_indices, positions = self._phrases[:2, matched_indices]
        # A phrase's substrings all overlap, so its highest and lowest set bits determine its range.
        starts = positions - np.frexp(bits)[1]
        ends = positions - np.frexp(bits & -bits)[1] + length
        is_range_start = change_mask(doc_indices)
        is_range_start[1:] |= starts[1:] > ends[:-1]
        return (
            doc_indices[is_range_start],
            starts[is_range_start],
            ends[np.roll(is_range_start, -1)],
        )

    def _parts(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[RestoreFn]]]:
        """Yield (phrase indices, routes, records, restore functions) in chunks of bounded size."""
        parser = self._parsing
        padded = self._parsing.padded(self._data)
        frequency_classes = self._answers("spread")[
            np.unique(self._triggers, return_inverse=True)[1]
        ]
        merge = parser.merge_equal
        plans = {
            _SHARED: (_PHRASE_BATCH_SIZE, [merge]),
            _FREQUENT: (_FREQUENT_BATCH_SIZE, [merge, parser.split, merge]),
        }
        for frequency_class, (batch_size, transforms) in plans.items():
            class_indices = np.flatnonzero(frequency_classes == frequency_class)
            for start in range(0, len(class_indices), batch_size):
                phrase_indices = class_indices[start : start + batch_size]
                restore_fns = []
                records = parser.records(
                    padded, self._phrases[:, phrase_indices], self._owners
                )
                for transform in transforms:
                    records, restore = transform(records)
                    restore_fns.append(restore)
                yield phrase_indices, parser.routes(
                    records, frequency_class == _FREQUENT
                ), records, restore_fns

    def _answers(self, name: str) -> np.ndarray:
        return flatten_bytes(self._stored[name].flatten())[0]


def _store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for block_id, batch in enumerate(
        iter_batch_slices(batches, 0), TaskContext.get().partitionId() << 32
    ):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
            stream.write_batch(batch)
        yield to_record_batch(
            [block_id], [batch.column(0).nbytes], [sink.getvalue().to_pybytes()]
        )


def _encode_trigger_counts(triggers: np.ndarray, counts: np.ndarray) -> Requests:
    """Encode each trigger as the half of its hash not used for routing, plus a 32-bit count."""
    counts = counts.clip(0, np.iinfo(np.uint32).max)
    return triggers, np.stack(
        [triggers.astype("<u4"), counts.astype("<u4")], axis=1
    ).view(np.uint8)


def _trigger_frequency_handler(frequent: int) -> RequestHandler:
    """Build a handler that classifies triggers as unique, shared or frequent.

    Hash collisions cause extra work but do not affect the result.
    """

    def merge_counts(requests: Requests) -> MergedRequests:
        routes, records = requests
        triggers, inverse = np.unique(routes, return_inverse=True)
        totals = np.bincount(inverse, records.view("<u4")[:, 1])
        return (
            _encode_trigger_counts(triggers, totals),
            lambda frequency_classes: frequency_classes[inverse],
        )

    def classify_triggers(records: np.ndarray) -> np.ndarray:
        triggers, counts = records.view("<u4").T
        inverse = np.unique(triggers, return_inverse=True)[1]
        totals = np.bincount(inverse, counts)
        frequency_classes = np.select(
            [totals == 1, totals <= frequent], [_UNIQUE, _SHARED], _FREQUENT
        )
        return frequency_classes.astype(np.uint8)[inverse]

    return RequestHandler(
        width=8, merge=merge_counts, answer=classify_triggers, answer_type=np.uint8
    )


def _earlier_occurrence_handler(parser: PrefixFreeParser) -> RequestHandler:
    """Build a handler that flags the substrings of a record that occur in an earlier document."""

    def deduplicate_requests(requests: Requests) -> MergedRequests:
        routes, records = requests
        distinct, restore = parser.merge_equal(records)
        return (routes[parser.one_of_each(records)], distinct), restore

    return RequestHandler(parser.width, deduplicate_requests, parser.judge, np.uint32)


def _trim_to_character_boundaries(
    data: np.ndarray, text: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    while is_continuation[starts].any() or is_continuation[ends].any():
        starts = starts + is_continuation[starts]
        ends = ends - is_continuation[ends]
    return text, starts, ends
