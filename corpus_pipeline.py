"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from runlens.llm import language_id, personal_data
from runlens.llm.batches import use_small_batches
from runlens.llm.near_duplicates import drop_near_duplicates
from runlens.llm.pieces import estimate_lane_count, tokenize_into_pieces
from runlens.llm.queries import END_OF_DOCUMENT
from runlens.llm.repeats import remove_repeats
from runlens.llm.vector_packing import SequenceLimits, pack_examples
from runlens.llm.vocabulary import load_vocabulary
from runlens.session import as_work_table

MIN_LANGUAGE_SCORE = 0.65


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters or a low language identification score.

    The model is trained on the documents' labels. Without labels, any document with a letter is kept.
    """
    use_small_batches(spark)
    model = language_id.train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored = language_id.identify_languages(_pack_extra_columns(docs), model)
    return _unpack_extra_columns(
        scored.filter(col("score") >= MIN_LANGUAGE_SCORE), docs
    )


def keep_first_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles).

    Documents with no words or no ID are all kept. Duplicate rows are reduced to one.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes found in an earlier document, dropping documents left empty.

    Multi-byte characters are never split. Null and already empty texts pass through unchanged.
    """
    use_small_batches(spark)
    packed = _pack_extra_columns(docs).withColumn("has_text", col("text").isNotNull())
    deduplicated = remove_repeats(
        packed.withColumnRenamed("text", "kept"), 50, "kept", whole_characters=True
    )
    remaining = deduplicated.filter("length(kept) > 0 OR size(removed) = 0")
    return _unpack_extra_columns(
        remaining, docs, when(col("has_text"), col("kept").cast("string"))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `<EMAIL>`, preserving all rows and null texts."""
    with_spans = personal_data.find_personal_data(
        _pack_extra_columns(docs), personal_data.train_span_model(docs)
    )
    return _unpack_extra_columns(
        with_spans, docs, personal_data.mask_spans(col("text"), col("spans"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its 16-bit `ids` and its position in a 2048-token sequence.

    A null or empty text yields one piece containing only the end-of-document token.
    """
    use_small_batches(spark)
    limits = SequenceLimits()
    pieces = tokenize_into_pieces(
        docs, load_vocabulary(), limits.longest_piece, END_OF_DOCUMENT
    )
    return pack_examples(pieces, limits, lanes=estimate_lane_count(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_first_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each result to the shared directory."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = as_work_table(stage(spark, docs, sf_dir))
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the rest in a struct to avoid column name collisions."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))


def _unpack_extra_columns(
    packed: DataFrame, original: DataFrame, new_text: Column | None = None
) -> DataFrame:
    """Restore the columns of `original`. Given `new_text`, replace `text` and update `n_chars`."""
    overrides = {"text": col("text")}
    if new_text is not None:
        packed = packed.withColumn("text", new_text)
        overrides["n_chars"] = length("text").cast("long")
    return packed.select(
        [
            overrides.get(name, col("rest")[name]).alias(name)
            for name in original.columns
        ]
    )
