"""Enrich incidents using caller-supplied batch functions, such as LLM clients."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull, trim, when

from runlens.operators.causes import CATEGORIES
from runlens.operators.incidents import (
    SHORT_INSTRUCTION,
    Advisor,
    fix_prompt,
    suggest_fixes,
)

# Takes a batch of texts and returns one response per text, in order. Runs on the executors.
Backend = Callable[[list[str]], Sequence[str | None]]
# Like `Backend`, but also takes the candidate labels and a task description.
ClassifyingBackend = Callable[[list[str], Sequence[str], str], Sequence[str | None]]
# Takes incidents with descriptions, the labels and the task, and adds `failure_category`.
Classifier = Callable[[DataFrame, Sequence[str], str], DataFrame]

DEFAULT_BATCH_SIZE = 256
DEFAULT_TASK = (
    "Choose the one label that names why this run of a SQL model failed or was slow."
)


def call_backend(
    backend: Backend, text: Column, batch_size: int = DEFAULT_BATCH_SIZE
) -> Column:
    """Call the backend on `text`, skipping nulls and deduplicating within each Arrow batch.

    Spark may recompute the column and the model may respond differently, so materialize the
    responses before reusing them.
    """
    if batch_size < 1:
        raise ValueError(f"batch_size must be positive, not {batch_size}")

    @arrow_udf("string")
    def get_responses(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks:
            encoded = chunk.dictionary_encode()
            unique_texts = encoded.dictionary.to_pylist()
            responses = []
            for start in range(0, len(unique_texts), batch_size):
                batch = unique_texts[start : start + batch_size]
                batch_responses = list(backend(batch))
                if len(batch_responses) != len(batch):
                    raise ValueError(
                        f"Got {len(batch_responses)} answers to {len(batch)} texts"
                    )
                responses.extend(batch_responses)
            yield pa.array(responses, pa.string()).take(encoded.indices)

    # Mark as nondeterministic so the optimizer does not inline the call everywhere it is used.
    return get_responses.asNondeterministic()(text)


def classify_with(
    incidents: DataFrame,
    classifier: ClassifyingBackend,
    labels: Sequence[str] = CATEGORIES,
    task: str = DEFAULT_TASK,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Add the predicted `failure_category`, or null if the prediction is not in `labels`."""
    description = col("incident_description")
    prediction = call_backend(
        lambda texts: classifier(texts, labels, task), description, batch_size
    )
    return _nullify_invalid_labels(
        incidents.withColumn("failure_category", prediction), labels
    )


def classifier_advisor(
    classifier: Classifier,
    playbook: DataFrame,
    labels: Sequence[str] = CATEGORIES,
    task: str = DEFAULT_TASK,
) -> Advisor:
    """Build an advisor that gets the category from `classifier` and the fix from the playbook.

    Both are null if the incident has no description or its prediction is not in `labels`.
    """
    return lambda df: suggest_fixes(
        _nullify_invalid_labels(classifier(df, labels, task), labels), playbook
    )


def write_fixes_with(
    incidents: DataFrame,
    writer: Backend,
    instruction: str = SHORT_INSTRUCTION,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Send the fix prompt to `writer` and add the trimmed response as `fix_suggestion`."""
    response = call_backend(writer, fix_prompt(instruction), batch_size)
    return incidents.withColumn("fix_suggestion", trim(response))


def backend_advisor(
    classifier: ClassifyingBackend,
    writer: Backend,
    instruction: str = SHORT_INSTRUCTION,
    batch_size: int = DEFAULT_BATCH_SIZE,
    labels: Sequence[str] = CATEGORIES,
    task: str = DEFAULT_TASK,
) -> Advisor:
    """Build an advisor that gets both the category and the fix from backends."""

    def advise(incidents: DataFrame) -> DataFrame:
        classified = classify_with(incidents, classifier, labels, task, batch_size)
        return write_fixes_with(classified, writer, instruction, batch_size)

    return advise


def keyword_classifier(
    labels_by_keyword: Mapping[str, str], otherwise: str
) -> ClassifyingBackend:
    """Build a dry-run backend that labels each text by the first matching keyword."""

    def classify(texts: list[str], _labels: Sequence[str], _task: str) -> list[str]:
        return [
            next(
                (
                    label
                    for keyword, label in labels_by_keyword.items()
                    if keyword in text
                ),
                otherwise,
            )
            for text in texts
        ]

    return classify


def length_reporter(template: str) -> Backend:
    """Build a dry-run backend that reports each prompt's `{length}`, for sizing a real run."""
    return lambda prompts: [template.format(length=len(prompt)) for prompt in prompts]


def _nullify_invalid_labels(classified: DataFrame, labels: Sequence[str]) -> DataFrame:
    category = col("failure_category")
    is_valid = category.isin(*labels) & isnotnull("incident_description")
    return classified.withColumn("failure_category", when(is_valid, category))
