import random

import numpy as np
import pytest

from runlens.operators.embeddings import search_by_embedding
from tests.builders import make_df, listed

SEARCH_REQUEST_SCHEMA = "request_id long, query string, hit_limit int"


@pytest.fixture
def embedder():
    return lambda texts: [[text.count(letter) for letter in "abcd"] for text in texts]


def test_hits_match_brute_force_cosine_ranking(spark, many_partitions, embedder):
    rng = random.Random(5)
    texts = {
        f"q{i:03}": "".join(rng.choices("abcdz", k=rng.randrange(6)))
        for i in range(200)
    }
    requests = [
        (1, "aab", 3),
        (2, "d", 40),
        (3, "unknown", 2),
        (4, "abcd", 500),
        (5, "cc", 1),
    ]
    incidents_df = make_df(
        spark, "query_id string, note string", [*texts.items(), ("no text", None)]
    )

    def cosine_similarity(*pair):
        left, right = np.array(embedder(pair))
        return round(
            left @ right / (np.linalg.norm(left) * np.linalg.norm(right) or 1), 5
        )

    expected = [
        (request_id, position, key)
        for request_id, query, limit in requests
        for position, key in enumerate(
            sorted(texts, key=lambda k: -cosine_similarity(query, texts[k])), 1
        )
        if position <= limit
    ]
    hits_df = search_by_embedding(
        incidents_df.repartition(3),
        make_df(spark, SEARCH_REQUEST_SCHEMA, requests),
        embedder,
        text="note",
        columns=(),
        searches_per_pass=2,
    )
    assert listed(hits_df, "request_id", "position", "query_id") == expected


def test_empty_requests_return_no_hits(spark, embedder):
    incidents_df = make_df(
        spark, "query_id string, incident_summary string", [("a", "abc")]
    )
    hits_df = search_by_embedding(
        incidents_df, make_df(spark, SEARCH_REQUEST_SCHEMA, []), embedder, columns=()
    )
    assert listed(hits_df) == []
