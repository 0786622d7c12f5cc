"""Root-cause classifier trained on past incidents labelled by engineers.

Uses naive Bayes over the error's unigrams and bigrams, the error code and the run's flags. Training
only aggregates counts, so it is single-pass and deterministic.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
)

from runlens.functions.text import strip_identifiers
from runlens.operators.backends import Classifier
from runlens.operators.causes import CATEGORIES, classify_incidents
from runlens.operators.incidents import Advisor, suggest_fixes

_NUM_FEATURES = 2**15
# Kept small because smoothing applies to every hashed feature, and most never occur.
_SMOOTHING = 0.001

# Capture the trailing notes of any description, and the error code and message of a failure.
_NOTES_PATTERN = r"((?:Spilled\. )?(?:Queued\. )?)Scanned \S+ GB\.\z"
_FAILURE_PATTERN = rf"(?s) s\. Code ([^:]*): (.*?)\. {_NOTES_PATTERN}"


def fit(training_df: DataFrame) -> PipelineModel | None:
    """Train on incidents with a `reviewed_category`. Return None if the input is empty."""
    if training_df.isEmpty():
        return None
    stages = [
        StringIndexer(
            inputCol="reviewed_category",
            outputCol="label",
            stringOrderType="alphabetAsc",
        ),
        HashingTF(
            inputCol="clues",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING),
    ]
    return Pipeline(stages=stages).fit(_with_feature_tokens(training_df))


def predict(
    model: PipelineModel | None,
    incidents: DataFrame,
    labels: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Add `predicted_category` and `confidence`. Without a model, use rules with confidence 0."""
    if model is None:
        return classify_incidents(incidents).select(
            *incidents.columns,
            col("failure_category").alias("predicted_category"),
            lit(0.0).alias("confidence"),
        )
    indexer, *scoring_stages = model.stages
    probabilities = arrays_zip(
        vector_to_array(col("probability")).alias("chance"),
        lit(indexer.labels).alias("label"),
    )
    best = array_max(
        F.filter(probabilities, lambda entry: entry["label"].isin(*labels))
    )
    return (
        PipelineModel(scoring_stages)
        .transform(_with_feature_tokens(incidents))
        .select(*incidents.columns, best.alias("best"))
        .selectExpr(
            "* EXCEPT (best)",
            "best.label AS predicted_category",
            "best.chance confidence",
        )
    )


def learned_advisor(model: PipelineModel | None, playbook: DataFrame) -> Advisor:
    """Build an advisor for refresh jobs that predicts categories with a fitted or loaded model."""

    def advise(incidents: DataFrame) -> DataFrame:
        predictions = predict(model, incidents)
        classified = predictions.withColumnRenamed(
            "predicted_category", "failure_category"
        )
        return suggest_fixes(classified, playbook)

    return advise


def parse_description_features(
    incidents: DataFrame, passthrough_col: Column | str
) -> DataFrame:
    """Select `passthrough_col` and the model inputs recoverable from `incident_description`."""
    description = col("incident_description")
    is_failure = description.rlike(_FAILURE_PATTERN)
    notes = regexp_extract(description, _NOTES_PATTERN, 1)
    return incidents.select(
        passthrough_col,
        when(is_failure, "FAIL").otherwise("SUCCESS").alias("execution_status"),
        when(is_failure, regexp_extract(description, _FAILURE_PATTERN, 1)).alias(
            "error_code"
        ),
        when(is_failure, regexp_extract(description, _FAILURE_PATTERN, 2)).alias(
            "error_message"
        ),
        (notes.contains("Spilled") | description.endswith(" ran unusually.")).alias(
            "has_spill"
        ),
        notes.contains("Queued").alias("had_queue_wait"),
    )


def description_classifier(model: PipelineModel | None) -> Classifier:
    """Build a classifier that picks the most likely candidate label from the description alone.
    The task prompt is ignored since the model is task-specific. Without a model, rules are used.
    """

    def classify(incidents: DataFrame, labels: Sequence[str], _task: str) -> DataFrame:
        predictions = predict(
            model,
            parse_description_features(incidents, struct("*").alias("incident")),
            labels,
        )
        return predictions.selectExpr(
            "incident.*", "predicted_category AS failure_category"
        )

    return classify


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Return the number of labelled rows and the prediction accuracy on them."""
    is_correct = (col("predicted_category") == col("reviewed_category")).cast("int")
    metrics = predictions.agg(count(is_correct), avg(is_correct)).toDF(
        "labelled", "accuracy"
    )
    return metrics.first().asDict()


def _with_feature_tokens(incidents: DataFrame) -> DataFrame:
    normalized_message = strip_identifiers(lower("error_message"))
    words = coalesce(regexp_extract_all(normalized_message, lit(r"\p{L}+"), 0), array())
    # Cross the flags into one feature: they are only informative together, and for non-failed runs.
    tokens_sql = """concat(
        words,
        zip_with(array_prepend(words, NULL), words, (one, next) -> concat_ws(' ', one, next)),
        array(
            concat_ws(':', 'code', error_code),
            if(execution_status = 'FAIL', 'failed:', concat_ws(
                ':', string(has_spill IS TRUE), string(had_queue_wait IS TRUE)))))"""
    return incidents.withColumn("words", words).withColumn("clues", expr(tokens_sql))
