import math
from collections import Counter

import pyarrow as pa
import pytest

from runlens.llm.language_id import identify_languages, train_language_model
from tests.llm.brute_force import index_by_first_column, documents, table

LABELLED_SCHEMA = pa.schema([("text", pa.string()), ("lang", pa.string())])
EXAMPLES = [
    ("the cat and the hat", "en"),
    ("this is that", "en"),
    ("der hund und die katze", "de"),
]


def predictions(spark, examples, texts):
    model = train_language_model(table(spark, LABELLED_SCHEMA, examples))
    docs_df = documents(spark, texts).selectExpr("*", "'old' AS score")
    by_doc_id = index_by_first_column(
        identify_languages(docs_df, model).select("doc_id", "lang_pred", "score")
    )
    return [by_doc_id[doc_id] for doc_id in range(len(texts))]


def char_ngrams(text):
    text = f" {text} "
    return [
        text[start : start + n]
        for n in range(1, 5)
        for start in range(len(text) - n + 1)
    ]


def test_scores_match_naive_bayes_over_char_ngrams(spark):
    counts = {"en": Counter(), "de": Counter()}
    for text, language in EXAMPLES:
        counts[language].update(char_ngrams(text))
    vocabulary = counts["en"] + counts["de"]

    def posterior(text):
        joint = {"en": 2 / 3, "de": 1 / 3}
        for language, lang_counts in counts.items():
            likelihoods = (
                (lang_counts[g] + 0.1) / (lang_counts.total() + 0.1 * len(vocabulary))
                for g in char_ngrams(text)
                if g in vocabulary
            )
            joint[language] *= math.prod(likelihoods)
        best = max(joint, key=joint.get)
        return best, pytest.approx(joint[best] / sum(joint.values()), abs=1e-4)

    actual = predictions(spark, EXAMPLES, ["at", "HUND!!  42 an", "e"])
    assert actual == [posterior("at"), posterior("hund an"), posterior("e")]


def test_handles_null_non_alphabetic_and_long_texts(spark):
    examples = [*EXAMPLES, (None, "fr"), ("le chat", None)]
    texts = [
        None,
        "",
        "12 ?! 😀",
        "the " * 300_000 + "hund",
        "the " * 10 + "hund " * 300_000,
    ]
    assert predictions(spark, examples, texts) == [
        *[("und", 0)] * 3,
        ("en", 1),
        ("de", 1),
    ]


def test_ties_are_broken_alphabetically(spark):
    assert predictions(spark, [("same", "b"), ("same", "a")], ["same"]) == [("a", 0.5)]


def test_handles_empty_training_set_and_empty_input(spark):
    assert predictions(spark, [], ["text"]) == [("und", 0)]
    assert predictions(spark, EXAMPLES, []) == []
