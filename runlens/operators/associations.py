"""Learn associations between text features and failure categories from labelled text.

The training data is each incident's error and fix, plus the searches that led engineers to open it.
A feature (`clue`) is a word stem or character 4-gram, so typos and unseen word forms still match
partially. The more specific a feature is to a category, the stronger the association.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    create_map,
    explode,
    lit,
    log1p,
    lower,
    regexp_replace,
    struct,
    translate,
)

from runlens.functions.text import strip_identifiers, distinct_words
from runlens.operators.relational import union_all
from runlens.schemas import DOUBLE, TEXT, build_schema

ASSOCIATION_SCHEMA = build_schema(clue=TEXT, failure_category=TEXT, strength=DOUBLE)

# Category -> common search terms. Covers the cold start before a deployment has logged searches.
SEED_PHRASES = {
    "timeout": "timed out, deadline, hang, hung, stuck, killed, cancelled, never finished",
    "schema_drift": "schema changed, column removed, field added, different structure or layout",
    "logic_error": "bug, mistake, wrong calculation, faulty sql code, typo",
    "warehouse_too_small": "undersized, ram, oom, spill, capacity, bigger machine",
    "warehouse_overloaded": "busy, congestion, contention, concurrency, crowded, backlog, waiting",
    "missing_object": "absent, deleted, dropped, vanished, lost table, view or relation",
    "permission_denied": "forbidden, unauthorized, rights, privileges, credentials, not allowed",
    "cost_spike": "expensive, costly, bill, spend, credits, budget, slow, wasteful",
    "data_quality_failure": "dirty, invalid, corrupt, inconsistent, doubled or blank records",
    "network_error": "connectivity, unreachable, disconnected, dns, offline, remote host",
}

# Query words that carry no search intent.
STOP_WORDS = (
    "a about an and any are at be by did do does for from how i in is it me of on or show that the"
    " there to was we were what when which who why with"
).split()

_NGRAM_SIZE = 4
# Added to each feature's total evidence to down-weight rare features.
_SMOOTHING = 0.3


def stem_text(text: Column) -> Column:
    """Lowercase text and strip common English suffixes, so that `spills` matches `spilled`."""
    return regexp_replace(
        lower(text), r"(?<=\p{L}{3})(ing|ed|es|e|(?<!s)s)(?!\p{L})", ""
    )


def extract_keywords(text: Column) -> Column:
    """Remove stop words and stem the remaining text with `stem_text`."""
    return stem_text(regexp_replace(lower(text), rf"\b({'|'.join(STOP_WORDS)})\b", " "))


def learn_associations(
    incidents: DataFrame, search_log: DataFrame | None = None
) -> DataFrame:
    """Compute the association `strength` (0 to 1) between each `clue` and `failure_category`.

    Word counts are log-scaled so that boilerplate error text does not outweigh search queries.
    """
    seeds = create_map(*[lit(text) for entry in SEED_PHRASES.items() for text in entry])
    category = col("failure_category")
    incident_text = concat_ws(
        " ",
        translate(category, "_", " "),
        seeds[category],
        "error_message",
        "fix_suggestion",
    )
    texts = [incidents.select(category, incident_text.alias("text"))]
    if search_log is not None:
        clicks = search_log.selectExpr(
            "opened_query_id AS query_id", "search_text AS text"
        )
        texts.append(clicks.join(incidents, "query_id").select(category, "text"))
    word_counts = (
        _explode_words(union_all(*texts).dropna()).groupBy(category, "word").count()
    )
    total_evidence = F.sum("evidence").over(Window.partitionBy("clue"))
    return (
        _explode_features(word_counts)
        .groupBy("clue", category)
        .agg(F.sum(F.pow(log1p("count"), 2)).alias("evidence"))
        .select(
            "clue",
            category,
            F.pow(col("evidence") / (total_evidence + _SMOOTHING), 2).alias("strength"),
        )
    )


def predict_causes(searches: DataFrame, associations: DataFrame) -> DataFrame:
    """Return the top-scoring `failure_category` and its `support` for each search's `query`."""
    features = _explode_features(
        _explode_words(searches.selectExpr("request_id", "query AS text"))
    )
    return (
        features.join(associations, "clue")
        .groupBy("request_id", "failure_category")
        .agg(F.round(F.sum(col("share") * col("strength")), 9).alias("support"))
        .groupBy("request_id")
        .agg(F.max(struct("support", "failure_category")).alias("best"))
        .select("request_id", "best.*")
    )


def _explode_words(texts: DataFrame) -> DataFrame:
    words = distinct_words(extract_keywords(strip_identifiers(col("text"))))
    return texts.withColumn("word", explode(words)).drop("text")


def _explode_features(words: DataFrame) -> DataFrame:
    """Emit a `clue` row for each word (`share` of 1) and its n-grams (shares summing to 1)."""
    ngram_count = f"greatest(length(word) + 3 - {_NGRAM_SIZE}, 1)"
    return words.selectExpr(
        "*", f"explode(sequence(0, {ngram_count})) AS place"
    ).selectExpr(
        "* EXCEPT (word, place)",
        f"if(place = 0, '=' || word, substring('<' || word || '>', place, {_NGRAM_SIZE})) AS clue",
        f"if(place = 0, 1, 1 / {ngram_count}) AS share",
    )
