"""Brute-force reference implementations of the operators, and builders for small test tables."""

import math
import os
import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
EMBEDDINGS = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float64())),
        ("label", pa.int32()),
    ]
)


def table(spark, schema, rows):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark, texts):
    return table(spark, DOCUMENTS, enumerate(texts))


def read_source_rows(source_dir, name, *columns):
    arrow_table = pq.read_table(f"{source_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def index_by_first_column(df):
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def generate_text(seed, words):
    """Generate random words that are unique with high probability."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=7)) for _ in range(words)
    )


@cache
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def token_ids(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def connected_components(ids, edges):
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for source, target in edges:
        low, high = sorted([find_root(source), find_root(target)])
        parent[high] = low
    return {node: find_root(node) for node in ids}


def near_duplicates(rows, words):
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(1, len(tokens) - words + 1)) if tokens else ()
        shingles[doc_id] = {tuple(tokens[start : start + words]) for start in starts}
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (left, right)
        for (left, right), overlap in overlaps.items()
        if 100 * overlap >= 80 * (len(shingles[left]) + len(shingles[right]) - overlap)
    ]
    roots = connected_components(shingles, edges)
    return {
        doc_id: (len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    }


def remove_repeated_spans(rows, length):
    """Return the removed byte ranges and the remaining bytes for each document ID."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        ngrams = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        mask = bytearray(len(data))
        for start in (start for start, ngram in enumerate(ngrams) if ngram in seen):
            mask[start : start + length] = b"\1" * length
        seen.update(ngrams)
        remaining = bytes(
            byte for byte, removed in zip(data, mask, strict=True) if not removed
        )
        result[doc_id] = (
            [match.span() for match in re.finditer(b"\1+", mask)],
            remaining,
        )
    return result


def is_finite(vector):
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def top_k(queries, rows, k):
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        hits += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked]
    return sorted(hits)


def embedding_duplicates(rows, threshold):
    groups, edges = defaultdict(list), []
    for vec_id, vector, label in rows:
        if label is not None and is_finite(vector) and any(vector):
            groups[label, len(vector)].append(
                (vec_id, np.array(vector) / math.hypot(*vector))
            )
    for members in groups.values():
        edges += [
            (a, b) for (a, x), (b, y) in combinations(members, 2) if x @ y >= threshold
        ]
    roots = connected_components([row[0] for row in rows], edges)
    degrees = Counter(node for edge in edges for node in edge)
    return {node: (degrees[node], root, root == node) for node, root in roots.items()}


def certain_spans(text):
    def get_digits(match):
        return [int(digit) for digit in re.sub("[^0-9]", "", match)]

    def is_card_number(match):
        luhn_terms = (
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(reversed(get_digits(match)))
        )
        return 16 <= len(get_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0

    pii_rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(get_digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in pii_rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def assert_packed(chunks, max_tokens):
    """Assert that chunks are contiguous per document and sequence, and sequences fit the limit."""
    for id_col, offset_col in (("doc_id", "start"), ("sequence_id", "offset")):
        token_counts = Counter()
        for chunk in sorted(
            chunks, key=lambda chunk, offset_col=offset_col: chunk[offset_col]
        ):
            assert chunk[offset_col] == token_counts[chunk[id_col]]
            token_counts[chunk[id_col]] += chunk["length"]
    assert max(token_counts.values()) <= max_tokens
    return token_counts
