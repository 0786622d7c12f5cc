"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, and every run of characters other than letters and marks becomes one space.
Training counts n-grams over the full text of each labelled row, pre-aggregating within each task.
The model is a matrix of languages by hash buckets, so its size does not depend on the corpus.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from runlens.llm.arrays import to_code_points, map_characters
from runlens.llm.batches import (
    BatchTransform,
    to_record_batch,
    iter_batch_slices,
    with_batch_columns,
)

UNDETERMINED = "und"

_SPACE = ord(" ")
# Bit flag that marks an encoded character as a letter; above the Unicode code point range.
_LETTER_FLAG = 1 << 21
# 2^32 divided by the golden ratio: the standard odd multiplier for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)
# Size limit for the collected and broadcast matrix: 256 MB of 32-bit floats.
_MAX_CELLS = 1 << 26
_LANGUAGES_PER_FLUSH = 32


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters for language identification.

    `log_likelihood` has one row per language and one column per bucket, plus a final zero column.
    """

    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray
    max_order: int
    bits: int


def train_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_order: int = 4,
    bits: int = 18,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on all rows, using n-grams of order 1 to `max_order` hashed into 2^`bits` buckets.

    Rows with a null label or text are ignored, and duplicates are counted each time. If no rows
    remain, the model has no languages. Buckets unseen in training do not affect the scores.
    """
    df = labelled.select(
        col(text_col).alias("text"), col(label_col).cast("string").alias("label")
    )
    df = df.dropna()
    max_languages = _MAX_CELLS >> bits
    label_counts = dict(
        df.groupBy("label").count().orderBy("label").limit(max_languages + 1).collect()
    )
    if len(label_counts) > max_languages:
        raise ValueError(
            f"{bits} bits allow at most {max_languages} languages; use fewer bits"
        )
    languages = list(label_counts)

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _count_ngrams(batches, languages, max_order, bits)

    partials = df.mapInArrow(
        count_partition_ngrams, "language int, bucket int, grams long"
    )
    totals = (
        partials.groupBy("language", "bucket")
        .agg(F.sum("grams").alias("grams"))
        .toArrow()
    )
    counts = np.zeros((len(languages), (1 << bits) + 1), np.float32)
    counts[totals["language"].to_numpy(), totals["bucket"].to_numpy()] = totals[
        "grams"
    ].to_numpy()

    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    counts[:, seen] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True, dtype=np.float64)
    )
    doc_counts = np.array(list(label_counts.values()), np.float64)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), counts, max_order, bits
    )


def identify_languages(
    df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add each text's most probable language as `lang_pred` and its probability as `score`.

    The full text is scored. Texts that are null or contain no letters get `und` and 0, as do all
    texts if the model has no languages. Ties go to the language that sorts first. No shuffle is
    needed, all rows are preserved, and output columns overwrite existing columns of the same name.
    """
    model_broadcast = df.sparkSession.sparkContext.broadcast(vars(model))

    def create_transform() -> BatchTransform:
        local_model = LanguageModel(**model_broadcast.value)
        return lambda texts: _predict(texts, local_model)

    return with_batch_columns(
        df, text_col, "lang_pred string, score double", create_transform
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str], max_order: int, bits: int
) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while counts_by_language:
            language, counts = counts_by_language.popitem()
            buckets = np.flatnonzero(counts[:-1]).astype(np.int32)
            language_ids = np.full_like(buckets, languages.index(language))
            yield to_record_batch(language_ids, buckets, counts[buckets])

    for batch in iter_batch_slices(batches, "text"):
        for language in batch["label"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["label"], language))
            counts = counts_by_language.setdefault(
                language, np.zeros((1 << bits) + 1, np.int64)
            )
            for buckets in _iter_ngram_buckets(
                *_normalise_texts(texts), max_order, bits
            ):
                counts += np.bincount(buckets, minlength=len(counts))
            if len(counts_by_language) >= _LANGUAGES_PER_FLUSH:
                yield from flush()
    yield from flush()


def _predict(texts: pa.Array, model: LanguageModel) -> list[pa.Array]:
    """Return the predicted language and its posterior probability for each text.

    Multiplies the sparse n-gram counts, given as buckets and offsets, by the log-likelihood matrix.
    """
    if not model.languages:
        return [pa.repeat(UNDETERMINED, len(texts)), pa.repeat(0.0, len(texts))]
    characters, offsets = _normalise_texts(texts)
    scores = np.repeat(model.log_prior[:, None], len(texts), axis=1)
    for buckets in _iter_ngram_buckets(
        characters, offsets, model.max_order, model.bits
    ):
        for score, weights in zip(scores, model.log_likelihood, strict=True):
            score += np.add.reduceat(weights.take(buckets), offsets[:-1])
    posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
    has_letter = np.maximum.reduceat(characters, offsets[:-1]) >= _LETTER_FLAG
    labels = pa.array([UNDETERMINED, *model.languages])
    return [
        labels.take((scores.argmax(axis=0) + 1) * has_letter),
        pa.array(posterior * has_letter),
    ]


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalise and space-pad the texts, returning a flat character array and per-text offsets."""
    padded = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), "", " "
    )
    code_points, offsets = to_code_points(padded)
    characters = map_characters(code_points, _encode_character, np.uint32)
    is_space = characters == _SPACE
    extra_space = is_space & np.roll(is_space, 1)
    extra_space[offsets[:-1]] = False
    return characters[~extra_space], offsets - np.searchsorted(
        np.flatnonzero(extra_space), offsets
    )


def _encode_character(character: str) -> int:
    if character.isalpha():
        return ord(character.lower()[0]) | _LETTER_FLAG
    return ord(character) if unicodedata.category(character).startswith("M") else _SPACE


def _iter_ngram_buckets(
    characters: np.ndarray, offsets: np.ndarray, max_order: int, bits: int
) -> Iterator[np.ndarray]:
    """Yield, for each n-gram order, the hash bucket of the n-gram starting at each position.

    N-grams that run past the end of their text go to the sentinel bucket 2^`bits`.
    """
    hashes = np.zeros_like(characters)
    lengths = np.diff(offsets)
    out_of_bounds = np.empty(0, np.int64)
    for shift in range(max_order):
        hashes ^= hashes >> np.uint32(15)
        hashes = (hashes + np.roll(characters, -shift)) * _MULTIPLIER
        buckets = (hashes >> np.uint32(32 - bits)).astype(np.intp)
        buckets[out_of_bounds] = 1 << bits
        yield buckets
        out_of_bounds = np.append(
            out_of_bounds, offsets[1:][lengths > shift] - shift - 1
        )
