"""Byte-level BPE encoding and decoding of a column, matching the `tokenizers` library's output.

No shuffle is needed. The vocabulary is broadcast, and each task caches the token ids of distinct
words. Each input row yields one output row, so duplicates are preserved and empty input gives empty
output. Texts are never truncated, so task memory scales with the longest text. Output columns
overwrite existing columns of the same name.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from runlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
)
from runlens.llm.batches import BatchTransform, with_batch_columns
from runlens.llm.merge_trees import BpeMerger
from runlens.llm.vocabulary import Vocabulary
from runlens.llm.words import WordSplitter

_MAX_CACHE_BYTES = 16 << 20


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    special_tokens: bool = True,
) -> DataFrame:
    """Add an `ids` column of token ids. Null or empty text yields an empty array.

    If `special_tokens` is false, special token strings are tokenized as ordinary text.
    """
    create_codec = codec_factory(df.sparkSession, vocabulary, special_tokens)

    def create_transform() -> BatchTransform:
        codec = create_codec()
        return lambda texts: [codec.encode(texts)]

    return with_batch_columns(df, text_col, "ids array<int>", create_transform)


def decode(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Add a `decoded` column with the text of each token id array, including special tokens.

    Null arrays are treated as empty, null and unknown ids are skipped, and invalid UTF-8 sequences
    are replaced with U+FFFD.
    """
    create_codec = codec_factory(df.sparkSession, vocabulary)

    def create_transform() -> BatchTransform:
        codec = create_codec()
        return lambda id_lists: [codec.decode(id_lists)]

    return with_batch_columns(df, ids_col, "decoded string", create_transform)


def round_trip(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker per task instead of two."""
    create_codec = codec_factory(df.sparkSession, vocabulary)

    def create_transform() -> BatchTransform:
        codec = create_codec()
        return lambda texts: [ids := codec.encode(texts), codec.decode(ids)]

    return with_batch_columns(
        df, text_col, "ids array<int>, decoded string", create_transform
    )


class Codec:
    """Per-task BPE encoder and decoder for Arrow batches."""

    def __init__(self, vocabulary: Vocabulary, special_tokens: bool = True) -> None:
        special = vocabulary.special if special_tokens else {}
        self._splitter = WordSplitter(special)
        self._merger = BpeMerger(vocabulary)
        self._tokens = pa.array([*vocabulary.tokens, b""], pa.large_binary())
        self._words = pa.array([token.encode() for token in special], pa.binary())
        self._word_ids = pa.array(
            [[value] for value in special.values()], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words, offsets = self._splitter.split(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        empty_id = len(self._tokens) - 1
        data, byte_offsets = flatten_bytes(
            self._tokens.take(np.where(ids < 0, empty_id, ids.clip(0, empty_id)))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        encoded = to_binary_array(data, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in encoded], pa.string()
        )

    def _ids_of(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return each word's token ids, merging uncached words and caching them if they fit."""
        cache_to_input = (
            pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        )
        indices = np.full(len(words) + 1, -1)
        indices[cache_to_input] = np.arange(len(cache_to_input))
        cache_misses = np.flatnonzero(indices[:-1] < 0)
        indices[cache_misses] = len(cache_to_input) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        word_ids = pa.concat_arrays([self._word_ids, self._merger.merge(new_words)])
        if word_ids.nbytes < _MAX_CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(indices[:-1])


def codec_factory(
    spark: SparkSession, vocabulary: Vocabulary, special_tokens: bool = True
) -> Callable[[], Codec]:
    """Broadcast the vocabulary and return a factory that each task calls to create its codec."""
    vocab_broadcast = spark.sparkContext.broadcast(vars(vocabulary))
    return lambda: Codec(Vocabulary(**vocab_broadcast.value), special_tokens)
