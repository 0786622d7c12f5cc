"""All names, addresses, numbers and keys in these tests are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from runlens.llm import label_model, personal_data
from tests.llm.brute_force import index_by_first_column, certain_spans, documents

FRAGMENTS = [
    *["a@b.c", "x_y", "@", ".", "-", "_", " ", "+", "(", ")", "\n", "😀", "é"],
    *["٣", "1", "0255", "256"],
    *[
        "1.2.3.4",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-0199",
        "555",
        "12345678",
    ],
]


def detect_personal_data(spark, texts):
    docs_df = documents(spark, texts).selectExpr("*", "'x' AS spans", "1 AS votes")
    return personal_data.find_personal_data(
        docs_df, personal_data.train_span_model(docs_df)
    )


def test_certain_spans_match_brute_force(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "😀 10.0.0.1 " * 512,
        "1 " * 50_000,
        "a@" + "b." * 2000,
    ]
    long_runs = ["a" * 300_000 + " @", "7" * 300_000]
    actual = index_by_first_column(
        detect_personal_data(spark, [*texts, *long_runs]).select("doc_id", "spans")
    )
    for doc_id, expected in enumerate([*map(certain_spans, texts), [], []]):
        assert [
            tuple(span[:3]) for span in actual[doc_id][0] if span.certain
        ] == expected


def test_masks_weakly_supervised_spans_without_false_positives(spark, capsys):
    expected = {
        "Ask Mr. John Quorvath about it.": "Ask Mr. <NAME> about it.",
        "Call me at (415) 555-0132 or +49 30 5550123.": "Call me at <LOCAL_PHONE> or <PHONE>.",
        'api token = "0f9a77c1e2b34d55a6c7d8e9f0a1b2c3"': 'api token = "<SECRET>"',
        "SSN: 219-09-9999, born on 1980-02-03": "SSN: <SSN>, born on <BIRTH_DATE>",
        "😀 She lives at 12 Quorvath Street": "😀 She lives at <ADDRESS>",
        "my card number 4111 1111 1111 1112": "my card number <CARD>",
        "+1 (555) 010-0199x 1.2.3.4@example.org é": "<PHONE>x <IP> é",
    }
    clean_texts = [
        None,
        "",
        "Under the Apache License, released on 2020-02-03 in New Quorvath.",
        "commit 0f9a77c1e2b34d55a6c7d8e9f0a1b2c3 fixes order 9807915762804491",
    ]
    expected |= {text: text for text in clean_texts}
    masked_df = detect_personal_data(spark, expected).select(
        "text", personal_data.mask_spans(col("text"), col("spans"))
    )
    assert dict(masked_df.collect()) == expected
    masked_df.explain()
    assert not re.search("Python|InArrow|Exchange", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert detect_personal_data(spark, []).collect() == []


def test_estimates_reliabilities_without_ground_truth():
    rng = np.random.default_rng(1)
    reliabilities = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < label_model.PRIOR, 1, -1)
    votes = true_labels * np.where(rng.random((50_000, 4)) < reliabilities, 1, -1)
    patterns, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    assert label_model.estimate_reliabilities(patterns, counts) == pytest.approx(
        reliabilities, abs=0.02
    )


def test_classifier_generalizes_to_spans_without_votes():
    features = np.array([[1.0, 1, 0], [-1.0, 0, 1]])
    weights = label_model.fit_classifier(
        features,
        np.array([0.8, 0.1]),
        np.array([500, 500]),
        start=np.array([1.5, 0, 0]),
    )
    positive_logit, negative_logit = label_model.logit(label_model.PRIOR) + weights[1:]
    assert positive_logit > 0 > negative_logit
