"""Word shingle sets as sorted 64-bit hashes, and Jaccard filters on their bottom-k sketches."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from runlens.llm.arrays import (
    change_mask,
    mix_hashes,
    lengths_to_offsets,
    concat_ranges,
)

_MISSING_VALUE = np.iinfo(np.int64).max
_BITS_PER_VALUE = 8


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes of each text's word shingles, and the per-text offsets.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    `shingle_size` words yields one shingle, and a text with no words yields none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = word_lists.flatten().dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_ids = encoded.indices.to_numpy()
    is_nonempty = (distinct_words != b"")[word_ids]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
        word_ids[is_nonempty]
    ]
    word_offsets = lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]

    word_counts = np.diff(word_offsets)
    padding = np.where(word_counts > 0, (shingle_size - word_counts).clip(0), 0)
    hashes = np.insert(hashes, np.repeat(word_offsets[1:], padding), 0)
    shingles = np.zeros_like(hashes)
    for shift in range(shingle_size):
        shingles = mix_hashes(shingles, np.roll(hashes, -shift))
    shingle_counts = (word_counts + padding - shingle_size + 1).clip(0)
    shingles = shingles[
        concat_ranges(lengths_to_offsets(word_counts + padding)[:-1], shingle_counts)
    ].view(np.int64)

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = change_mask(shingles)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


@dataclass(frozen=True)
class Similarity:
    """A Jaccard threshold, with candidate prefilters based on bottom-`k` sketches.

    `hits` is how many of the k smallest hashes of a union must be in both sets for a pair to pass.
    """

    threshold: Fraction
    k: int
    hits: int

    @classmethod
    def of(cls, threshold: float, k: int, miss_rate: float) -> "Similarity":
        """Build the strictest filters with a false negative rate <= `miss_rate` at the threshold."""
        if not 0 < threshold <= 1 or (1 - threshold) ** k > miss_rate:
            raise ValueError(
                "The threshold must lie in (0, 1], and k must allow the miss rate"
            )
        probabilities = (
            math.comb(k, n) * threshold**n * (1 - threshold) ** (k - n)
            for n in range(k)
        )
        hits = sum(tail <= miss_rate for tail in accumulate(probabilities))
        return cls(Fraction(threshold).limit_denominator(10**6), k, hits)

    def reached(self, overlap, total):
        """Check `overlap / total >= threshold` in exact arithmetic, for numbers or columns."""
        return overlap * self.threshold.denominator >= total * self.threshold.numerator

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return, per set size, the minimum number of sketch values shared with any passing set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        min_common = -(-sizes * numerator // denominator)
        max_different = sizes * (denominator - numerator) // numerator
        return np.minimum(min_common, np.maximum(self.hits, self.k - max_different))

    def bitmaps(self, sketches: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one bitmap per sketch.

        The Hamming distance of two bitmaps is at most the size of the sketches' symmetric difference.
        """
        width = 64 * math.ceil(self.k * _BITS_PER_VALUE / 64)
        bits = np.zeros((len(lengths), width), bool)
        bits[np.repeat(np.arange(len(lengths)), lengths), sketches % width] = True
        return np.packbits(bits, axis=1).view(np.int64)

    def sketch_matrix(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's sketch as a matrix row, padded to k values."""
        lengths = np.diff(offsets).clip(0, self.k)
        matrix = np.full((len(lengths), self.k), _MISSING_VALUE)
        matrix[np.arange(self.k) < lengths[:, None]] = hashes[
            concat_ranges(offsets[:-1], lengths)
        ]
        return matrix

    def estimate_passes(self, sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the `candidates` whose estimated similarity to `sketch` is high enough.

        The fraction of the union's sketch found in both sets estimates the Jaccard index (Broder,
        1997), and is exact if the union has fewer than k values.
        """
        merged = np.sort(
            np.hstack([np.broadcast_to(sketch, candidates.shape), candidates]), axis=1
        )
        is_present = merged != _MISSING_VALUE
        is_shared = (merged[:, 1:] == merged[:, :-1]) & is_present[:, 1:]
        hits = (is_shared & (np.cumsum(~is_shared, axis=1) < self.k)).sum(axis=1)
        union_size = is_present.sum(axis=1) - is_shared.sum(axis=1)
        return np.where(
            union_size < self.k, self.reached(hits, union_size), hits >= self.hits
        )
