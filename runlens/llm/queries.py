"""Predefined jobs that run each operator over a full source table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from runlens.llm import bpe, language_id, personal_data, sharding
from runlens.llm.batches import use_small_batches
from runlens.llm.near_duplicates import find_near_duplicates
from runlens.llm.pieces import estimate_lane_count, tokenize_into_pieces
from runlens.llm.range_join import find_embedding_duplicates
from runlens.llm.repeats import remove_repeats
from runlens.llm.span_kinds import SPAN_KINDS
from runlens.llm.token_matrices import pack_matrices, write_matrices
from runlens.llm.top_k import quantise, top_k
from runlens.llm.vector_packing import SequenceLimits, pack_examples
from runlens.llm.vocabulary import load_vocabulary
from runlens.session import as_work_table, new_work_dir

SHARDS = 40
END_OF_DOCUMENT = 1

# DuckDB equivalent of `nearest_embeddings`.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_inner_product(q.vector, r.vector)::BIGINT AS score
    FROM vectors q JOIN vectors r ON q.vec_id != r.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's shard and slot across 40 shards, and its shard after adding a 41st.

    Rows with the same id, including null, go to the same shard. Their text checksums distribute
    them across the tasks that assign slots and make their order deterministic.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    documents = _read_table(spark, source_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    weights = sharding.equal_weights(SHARDS)
    expanded_weights = sharding.equal_weights(SHARDS + 1)
    sharded_df = as_work_table(sharding.assign_shards(documents, "doc_id", weights))
    key_cols = ["doc_id", "text_crc32", "size"]
    slotted_df = sharding.with_slots(sharded_df, key_cols).select(
        *sharded_df.columns, "slot"
    )
    return sharding.assign_shards(slotted_df, "doc_id", expanded_weights, "grown_shard")


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenized_df = bpe.round_trip(
        _read_texts(spark, source_dir, "decoded"), load_vocabulary(), "decoded"
    )
    return tokenized_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantised inner product."""
    vectors = quantise(_read_table(spark, source_dir, "embeddings"), scale=64)
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def training_matrices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to shared storage as token matrices of width 2048 and read them back."""
    vocabulary = load_vocabulary()
    packed = pack_matrices(
        _read_texts(spark, source_dir), vocabulary, vocabulary.special["<|endoftext|>"]
    )
    return write_matrices(packed, new_work_dir(spark, "matrices"))


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens and return each piece's position."""
    documents = _read_texts(spark, source_dir)
    limits = SequenceLimits()
    pieces = tokenize_into_pieces(
        documents,
        load_vocabulary(),
        limits.longest_piece,
        END_OF_DOCUMENT,
        id_type="<u4",
    )
    checksummed_df = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    packed = pack_examples(checksummed_df, limits, lanes=estimate_lane_count(documents))
    piece_cols = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    return packed.select(*piece_cols, "sequence_id", "offset", "loss_tokens")


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 50-byte substrings that also occur in an earlier document.

    Return the amount removed from each document and a digest of its remaining text.
    """
    documents = _read_texts(spark, source_dir, "kept").withColumn(
        "n_bytes", zeroifnull(octet_length("kept")).cast("long")
    )
    return remove_repeats(documents, length=50, text="kept").select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a word-bigram Jaccard similarity threshold of 0.8."""
    return find_near_duplicates(_read_texts(spark, source_dir), words=2, threshold=0.8)


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster embeddings within each label at a cosine similarity threshold of 0.93."""
    return find_embedding_duplicates(
        _read_table(spark, source_dir, "embeddings"), 0.93, within="label"
    )


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the `certain` spans."""
    documents = _read_texts(spark, source_dir)
    spans_df = personal_data.find_personal_data(
        documents, personal_data.train_span_model(documents)
    )
    count_cols = (
        expr(
            f"CAST(size(filter(certain, span -> span.kind = '{name}')) AS BIGINT) AS n_{name}"
        )
        for name in (kind.name for kind in SPAN_KINDS if kind.certain)
    )
    return spans_df.withColumn(
        "certain", F.filter("spans", lambda span: span["certain"])
    ).select(
        "doc_id",
        *count_cols,
        sha2(_format_spans("certain"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split.

    Documents with a null id are never held out.
    """
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = _read_table(spark, source_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = language_id.train_language_model(documents.filter("NOT held_out"))
    unlabelled_df = documents.select("doc_id", "held_out", "text")
    return language_id.identify_languages(unlabelled_df, model).drop("text")


def _read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table_name}.parquet")


def _read_texts(
    spark: SparkSession, source_dir: str, text_col: str = "text"
) -> DataFrame:
    """Read `doc_id` and the document text, aliased as `text_col`.

    Using an operator's output column name makes it overwrite the text instead of returning both.
    """
    return _read_table(spark, source_dir, "documents").select(
        "doc_id", col("text").alias(text_col)
    )


def _format_spans(spans_col: str) -> Column:
    entries = transform(
        spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")
