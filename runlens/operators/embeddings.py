"""Semantic search by exact cosine similarity, using a caller-supplied embedding model.

Each incident is embedded once. Query vectors are broadcast to the executors, which emit only the
top-scoring incidents in each batch, so incident vectors are never shuffled.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from runlens.operators.ordering import with_row_number
from runlens.operators.relational import create_empty_df, union_all
from runlens.operators.search import HIT_COLUMNS, select_top_hits
from runlens.schemas import DOUBLE, LONG, TEXT, build_schema
from runlens.session import cut_lineage

# Takes a batch of texts and returns one vector per text, in order. Runs on the executors.
Embedder = Callable[[list[str]], ArrayLike]

# Limits the broadcast size. Additional searches require more passes over the incidents.
SEARCHES_PER_PASS = 1000

_SCORE_SCHEMA = build_schema(request_id=LONG, query_id=TEXT, score=DOUBLE)


def search_by_embedding(
    incidents: DataFrame,
    searches: DataFrame,
    embedder: Embedder,
    text: str = "incident_summary",
    columns: tuple[str, ...] = HIT_COLUMNS,
    searches_per_pass: int = SEARCHES_PER_PASS,
) -> DataFrame:
    """Return the `hit_limit` incidents per `request_id` whose `text` is most similar to `query`."""
    documents = cut_lineage(
        incidents.dropna(subset=[text]).select(
            "query_id", *columns, _embed_normalised(embedder, text)
        )
    )
    requests = cut_lineage(
        with_row_number(searches, ["request_id"], "place", start=0).select(
            "place", "request_id", "hit_limit", _embed_normalised(embedder, "query")
        )
    )
    scores_per_pass = [
        _score_nearest_documents(
            documents,
            requests.filter(
                col("place").between(offset, offset + searches_per_pass - 1)
            ),
        )
        for offset in range(0, requests.count(), searches_per_pass)
    ]
    hits = select_top_hits(
        union_all(
            create_empty_df(requests.sparkSession, _SCORE_SCHEMA), *scores_per_pass
        ),
        requests,
    )
    return hits.join(documents, "query_id").select(*hits.columns, *columns)


def _embed_normalised(embedder: Embedder, text: str) -> Column:
    """Return the L2-normalised embedding of `text`. Zero vectors are left unchanged."""

    @arrow_udf("array<float>")
    def embed(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks:
            encoded = chunk.dictionary_encode()
            vectors = np.asarray(embedder(encoded.dictionary.to_pylist()), np.float32)
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            yield pa.array(list(vectors / np.where(norms > 0, norms, 1))).take(
                encoded.indices
            )

    return embed(text).alias("vector")


def _score_nearest_documents(documents: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the top-k document scores in each batch for every search, including ties."""
    search_table = searches.select("request_id", "hit_limit", "vector").toArrow()
    broadcast_searches = documents.sparkSession.sparkContext.broadcast(search_table)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        request_ids, limits, vectors = (
            column.to_numpy() for column in broadcast_searches.value.columns
        )
        query_vectors = np.stack(vectors).astype(np.float64)
        for batch in batches:
            doc_vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            scores = np.round(query_vectors @ doc_vectors.T, 6)
            kth = -min(limits.max(), len(batch))
            search_indices, doc_indices = np.nonzero(
                scores >= np.partition(scores, kth)[:, [kth]]
            )
            yield pa.record_batch(
                {
                    "request_id": request_ids[search_indices],
                    "query_id": batch["query_id"].take(doc_indices),
                    "score": scores[search_indices, doc_indices],
                }
            )

    return documents.select("query_id", "vector").mapInArrow(
        score_batches, _SCORE_SCHEMA
    )
