"""Vectorized pre-tokenization: split a batch of texts into words for byte-level BPE.

A word is a run of letters, digits or other symbols with an optional leading space, a run of
whitespace, an English contraction suffix, or a special token. Merges never cross word boundaries.
"""

import re
from collections.abc import Collection, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from runlens.llm.arrays import (
    to_binary_array,
    to_code_points,
    flatten_bytes,
    map_characters,
)

# Suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# One example per class: letter, digit, symbol. A character that groups with none is whitespace.
_CLASS_EXAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CLASS_EXAMPLES)


class WordSplitter:
    """Finds all word boundaries in a batch by comparing the classes of adjacent characters."""

    def __init__(self, special: Collection[str]) -> None:
        longest_first = sorted(special, key=len, reverse=True)
        self._special = (
            re.compile("|".join(map(re.escape, longest_first))) if special else None
        )
        self._class_of = cache(_character_class)

    def split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return a flat array of UTF-8 words and each text's offset into that array."""
        code_points, offsets = to_code_points(texts)
        special_spans = list(self._special_spans(texts, offsets))
        boundaries = np.zeros(len(code_points) + 1, bool)
        boundaries[offsets] = True
        for start, end in special_spans:
            boundaries[start] = boundaries[end] = True

        starts = _find_run_starts(
            code_points,
            map_characters(code_points, self._class_of, np.uint8),
            boundaries,
        )
        _split_contractions(starts, code_points, boundaries)
        for start, end in special_spans:
            starts[start + 1 : end] = False

        data, _ = flatten_bytes(texts)
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        word_offsets = np.flatnonzero(starts)
        return to_binary_array(data, byte_offsets[word_offsets]), np.searchsorted(
            word_offsets, offsets
        )

    def _special_spans(
        self, texts: pa.Array, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if self._special:
            for text, offset in zip(texts.to_pylist(), offsets, strict=False):
                for match in self._special.finditer(text or ""):
                    yield offset + match.start(), offset + match.end()


def _character_class(character: str) -> int:
    """Classify a character using `tokenizers`, whose Unicode version differs from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    matches = (
        len(pre_tokenizer.pre_tokenize_str(example + character)) == 1
        for example in _CLASS_EXAMPLES
    )
    return next(
        (index for index, is_match in enumerate(matches) if is_match), _WHITESPACE_CLASS
    )


def _find_run_starts(
    code_points: np.ndarray, classes: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Mark word starts at hard boundaries, class changes and the last whitespace before a run."""
    starts = boundaries.copy()
    starts[1:-1] |= classes[1:] != classes[:-1]
    is_whitespace = classes == _WHITESPACE_CLASS
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~boundaries[1:-1]
    starts[:-2] |= is_last_whitespace
    starts[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))
    return starts


def _split_contractions(
    starts: np.ndarray, code_points: np.ndarray, boundaries: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((code_points == ord("'")) & starts[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~boundaries[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True
