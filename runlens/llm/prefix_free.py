"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting based on the parse.

A *trigger* is a text window whose minimum rolling hash is at its first or last position. This
depends only on the window's content, so identical text has identical triggers, and one occurs at
least every `step` bytes. A *phrase* runs from one trigger to the end of the next. Phrase suffixes
longer than a trigger form a prefix-free set. Corpus suffixes can therefore be sorted by their
phrase suffix in the *dictionary*, with ties broken by the *parse* suffix that follows.

Finding fixed-length repeats only requires sorting to that depth. Each phrase occurrence is
therefore stored as a fixed-width *record*, with as much of the following parse as the depth covers:

    closing trigger | right context | right length | left context | left length | owner

The owner is the document's rank in id order. A record's *duplicate mask* has bit j - 1 set if the
substring starting j bytes before the trigger also occurs in a document earlier than the owner.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from runlens.llm.arrays import change_mask, mix_hashes

_NGRAM_SIZE = 4
# 2^32 divided by the golden ratio: the standard odd multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_OWNER_BYTES = 8
_MIN_REPEAT_LENGTH = 12
_RECORD_BATCH_SIZE = 4096

# Maps the duplicate masks of derived records back to the original records.
RestoreFn = Callable[[np.ndarray], np.ndarray]


class PrefixFreeParser:
    """Parses text into fixed-width records to detect repeated substrings of `length` bytes."""

    def __init__(self, length: int) -> None:
        if not _MIN_REPEAT_LENGTH <= length <= 255:
            raise ValueError(f"Repeats must be {_MIN_REPEAT_LENGTH} to 255 bytes long")
        self.length = length
        self.step = min((length - _NGRAM_SIZE) // 2, 32)
        self.window = self.step + _NGRAM_SIZE
        self.tail = length - self.window - 1
        self.width = length + self.step + 1 + _OWNER_BYTES
        self._after, self._before = length - 1, length + self.step

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a (4, num_phrases) array: text index, closing trigger position, and left and right
        context lengths. Phrases too close to the end of the text to hold a repeat are dropped.
        """
        positions = self._triggers(data)
        text_idx = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(positions, offsets))
        )
        left_len = positions - np.maximum(
            np.append(0, positions)[:-1], offsets[text_idx]
        )
        right_len = np.minimum(
            offsets[text_idx + 1] - positions - self.window, self.tail
        )
        return np.array([text_idx, positions, left_len, right_len])[
            :, (right_len >= 0) & (left_len + right_len > self.tail)
        ]

    def padded(self, data: np.ndarray) -> np.ndarray:
        """Zero-pad `data` so that a full record can be read around every trigger."""
        return np.pad(data, (self.step, self.length))

    def records(
        self, padded: np.ndarray, phrases: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Build one record per phrase, as a row of bytes."""
        text_idx, positions, left_len, right_len = phrases
        context = sliding_window_view(padded, self.step + self._after)[positions]
        prefix_masks = np.tri(context.shape[1] + 1, context.shape[1], -1, dtype=bool)
        context *= (
            prefix_masks[self.step + self.window + right_len]
            ^ prefix_masks[self.step - left_len]
        )
        return self._assemble(context, left_len, right_len, owners[text_idx])

    def merge_equal(self, records: np.ndarray) -> tuple[np.ndarray, RestoreFn]:
        """Deduplicate records and sort them by parse suffix, keeping the earliest owner of each."""
        order = np.argsort(_to_byte_strings(records))
        sorted_records = records[order]
        is_first = change_mask(_to_byte_strings(sorted_records[:, :-_OWNER_BYTES]))
        distinct = sorted_records[is_first]
        inverse = np.empty(len(order), np.int32)
        inverse[order] = np.cumsum(is_first) - 1
        local_masks = self._starts(records) * (
            _owners(records) > _owners(distinct)[inverse]
        )
        return distinct, lambda masks: masks[inverse] | local_masks

    def one_of_each(self, records: np.ndarray) -> np.ndarray:
        """Return a representative input index for each distinct record from `merge_equal`."""
        return np.unique(
            _to_byte_strings(records[:, :-_OWNER_BYTES]), return_index=True
        )[1]

    def split(self, records: np.ndarray) -> tuple[np.ndarray, RestoreFn]:
        """Explode records into one record per substring, zeroing the text outside it."""
        record_idx, left_len = find_set_bits(self._starts(records))
        rows = records[record_idx]
        num_records = len(records)
        context = np.hstack(
            [rows[:, self.length : self._before], rows[:, : self._after]]
        )
        offsets = np.arange(context.shape[1]) - np.arange(self.step + 1)[:, None]
        context *= ((offsets >= 0) & (offsets < self.length))[self.step - left_len]
        exploded = self._assemble(
            context, left_len, self.tail + 1 - left_len, _owners(rows)
        )
        return exploded, lambda masks: np.bincount(
            record_idx, masks, num_records
        ).astype(np.uint32)

    def routes(self, records: np.ndarray, use_full_text: bool) -> np.ndarray:
        """Return routing keys: a hash of each record's trigger, or its text if `use_full_text`."""
        starts = np.arange(len(records)) * self.width
        length = self.width - _OWNER_BYTES if use_full_text else self.window
        return compute_fingerprints(records.ravel(), starts, length)

    def judge(self, records: np.ndarray) -> np.ndarray:
        """Compute duplicate masks. `records` must include the earliest owner of each substring."""
        sorted_records, restore = self.merge_equal(records)
        group_starts = np.flatnonzero(
            change_mask(_to_byte_strings(sorted_records[:, : self.window]))
        )
        batch_bounds = [
            *group_starts[change_mask(group_starts // _RECORD_BATCH_SIZE)],
            len(sorted_records),
        ]
        return restore(
            np.concatenate(
                [self._judge(sorted_records[a:b]) for a, b in pairwise(batch_bounds)]
            )
        )

    def _judge(self, parse: np.ndarray) -> np.ndarray:
        """Sort the corpus suffixes and flag each substring that also has an earlier owner."""
        parse_rank, left_len = find_set_bits(self._starts(parse))
        dictionary_rank = self._dictionary_ranks(parse, parse_rank, left_len)
        suffix_array = np.argsort(dictionary_rank * len(parse) + parse_rank)
        parse_rank = parse_rank[suffix_array]
        left_len = left_len[suffix_array]

        # Two parse suffixes match to a given depth if every adjacent pair between them has a
        # longest common prefix (LCP) of at least that depth.
        differs = parse[1:, : self._after] != parse[:-1, : self._after]
        lcp = np.append(
            0, np.where(differs.any(axis=1), differs.argmax(axis=1), self._after)
        )
        depths = self.length - np.arange(self.step + 1)
        prefix_groups = np.cumsum(lcp < depths[:, None], axis=1)

        is_run_start = change_mask(
            dictionary_rank[suffix_array], prefix_groups[left_len, parse_rank]
        )
        owners = _owners(parse)[parse_rank]
        min_owners = np.minimum.reduceat(owners, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
        bits = (owners > min_owners) << (left_len - 1)
        return np.bincount(parse_rank, bits, len(parse)).astype(np.uint32)

    def _dictionary_ranks(
        self, records: np.ndarray, record_idx: np.ndarray, left_len: np.ndarray
    ) -> np.ndarray:
        """Return the rank of each phrase suffix in the suffix array of the distinct phrases."""
        phrase_width = self.step + self.window
        phrases = np.hstack(
            [records[:, self.length : self._before], records[:, : self.window]]
        )
        _, unique_idx, phrase_ids = np.unique(
            _to_byte_strings(phrases), return_index=True, return_inverse=True
        )
        dictionary = np.pad(phrases[unique_idx], ((0, 0), (0, self.step)))
        starts = phrase_ids[record_idx] * dictionary.shape[1] + self.step - left_len
        ranks = np.zeros(dictionary.size, np.int64)
        ranks[starts] = 1
        unique_starts = np.flatnonzero(ranks)
        ranks[unique_starts] = _string_ranks(
            sliding_window_view(dictionary.ravel(), phrase_width)[unique_starts]
        )
        return ranks[starts]

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        if len(data) < self.window:
            return np.empty(0, np.int64)
        window_min = hashes = _sliding_byte_view(data, "<u4") * _HASH_MULTIPLIER
        window_size = 1
        while window_size <= self.step:
            shift = min(window_size, self.step + 1 - window_size)
            window_min = np.minimum(window_min[:-shift], window_min[shift:])
            window_size = window_size + shift
        return np.flatnonzero(
            (window_min == hashes[: -self.step]) | (window_min == hashes[self.step :])
        )

    def _starts(self, records: np.ndarray) -> np.ndarray:
        """Return a bitmask per record, marking the start of every full-length substring."""
        end_bit = records[:, self._before].astype(np.int64)
        start_bit = self.tail - records[:, self._after].astype(np.int64)
        return ((1 << end_bit) - (1 << start_bit)).astype(np.uint32)

    def _assemble(
        self,
        context: np.ndarray,
        left_len: np.ndarray,
        right_len: np.ndarray,
        owners: np.ndarray,
    ) -> np.ndarray:
        records = np.empty((len(context), self.width), np.uint8)
        records[:, : self._after], records[:, self._after] = (
            context[:, self.step :],
            right_len,
        )
        records[:, self.length : self._before] = context[:, : self.step]
        records[:, self._before] = left_len
        records[:, -_OWNER_BYTES:] = owners.astype(">u8")[:, None].view(np.uint8)
        return records


def compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Compute a 64-bit hash of the `length` bytes (at least eight) at each start offset."""
    hashes = np.zeros(len(starts), np.uint64)
    if len(starts):
        words = _sliding_byte_view(data, "<u8")
        for offset in [*range(0, length - 8, 8), length - 8]:
            hashes = mix_hashes(hashes, words[starts + offset])
    return hashes


def find_set_bits(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mask index and 1-based bit position of every set bit."""
    bits = np.unpackbits(masks.astype("<u4").view(np.uint8), bitorder="little")
    positions = np.flatnonzero(bits.view(bool))
    return positions >> 5, (positions & 31) + 1


def _string_ranks(rows: np.ndarray) -> np.ndarray:
    """Return dense lexicographic ranks. Presorting on the first eight bytes speeds up the sort."""
    prefix_order = np.argsort(
        np.ascontiguousarray(rows[:, :8]).view(">u8").ravel().astype(np.uint64)
    )
    strings = _to_byte_strings(rows)[prefix_order]
    full_order = np.argsort(strings, kind="stable")
    ranks = np.empty(len(rows), np.int64)
    ranks[prefix_order[full_order]] = np.cumsum(change_mask(strings[full_order]))
    return ranks


def _sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def _to_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _owners(records: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(records[:, -_OWNER_BYTES:])
        .view(">u8")
        .ravel()
        .astype(np.uint64)
    )
