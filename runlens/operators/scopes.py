"""Extract a question's scope: quoted text, filter, entity names, failure category and period."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

from runlens.operators import metrics
from runlens.operators.causes import CATEGORIES
from runlens.operators.periods import with_period
from runlens.session import cut_lineage

# Failure category -> regex that matches it in a question.
CATEGORY_PATTERNS = {name: name.replace("_", "[_ ]") + "s?" for name in CATEGORIES} | {
    "timeout": "timeouts?|timed out",
    "warehouse_too_small": "warehouse_too_small|warehouse (?:being|is|was) too small",
    "warehouse_overloaded": "warehouse[_ ](?:being |is |was )?overloaded",
    "permission_denied": "permissions?(?:[_ ]denied)?",
    "network_error": "network(?:[_ ]errors?)?",
    "data_quality_failure": "data[_ ]quality(?:_failure)?",
}

_NUMBER_WORDS = "two three four five six seven eight nine ten eleven twelve".split()
_ANY_CATEGORY_PATTERN = "|".join(CATEGORY_PATTERNS.values())
_NEGATION_PATTERN = (
    r"(?:not|non|other than|except(?: for)?|excluding|apart from|without)[ -]"
)
_CATEGORY_FILTER_PATTERN = (
    rf"({_NEGATION_PATTERN}(?:an? |due to |caused by )?)?({_ANY_CATEGORY_PATTERN})"
)
_ENTITY_NAME_PATTERN = (
    r"\w+_\w+|(?<=wrong with )(?!(?:a|all|every\w*|it|my|our|that|the|them|this)\b)\w+"
)
_QUOTED_TEXT_PATTERN = r'(?<!\w)"([^"]+)"'
_FILTER_CLAUSE_PATTERN = r"(?is) where (.+?) is (.+?)[ .?!]*$"
_LIMIT_PATTERN = r"(?i)\b(?:top|the|its|last|latest|first) (\d{1,9})\b"


def whole_word_pattern(pattern: str) -> str:
    """Wrap `pattern` in a case-insensitive, whole-word regex."""
    return rf"(?is)\b(?:{pattern})\b"


def contains_words(pattern: str, column: str = "wording") -> Column:
    """Check whether `column` contains a whole-word match for `pattern`."""
    return col(column).rlike(whole_word_pattern(pattern))


def replace_phrases(text: Column, rules: Mapping[str, str]) -> Column:
    """Apply the whole-word replacement `rules` to `text` in order."""
    return reduce(
        lambda acc, pattern: regexp_replace(
            acc, whole_word_pattern(pattern), rules[pattern]
        ),
        rules,
        text,
    )


def with_scope(
    questions: DataFrame, warehouses: DataFrame, as_of: datetime
) -> DataFrame:
    """Extract each question's scope into search filter columns, leaving the rest in `wording`.

    A word that contains an underscore or follows "wrong with" is a warehouse name if it appears in
    `warehouses`, and a model name otherwise. A negated category becomes `excluded_category`.
    `has_odd_scope` flags questions with more than one value for a filter.
    """
    wording = col("wording")
    cleaned = trim(regexp_replace(translate("question", "’“”", '\'""'), r"\s+", " "))
    word_to_digits = {word: str(number) for number, word in enumerate(_NUMBER_WORDS, 2)}
    fields = [
        field for mart in metrics.MARTS for field in (*mart.dimensions, *mart.measures)
    ]
    name_pattern = rf"(?U)(?:model )?((?!(?:{'|'.join([*fields, *CATEGORIES])})\b)(?:{_ENTITY_NAME_PATTERN}))(?: model)?"

    def extract_and_strip(pattern: str, **extracted: Column) -> dict[str, Column]:
        return extracted | {"wording": regexp_replace(wording, pattern, " ")}

    category = coalesce(
        *[
            when(contains_words(pattern), name)
            for name, pattern in CATEGORY_PATTERNS.items()
        ]
    )
    is_negated = (
        regexp_extract(wording, whole_word_pattern(_CATEGORY_FILTER_PATTERN), 1) != ""
    )
    scoped = (
        questions.select(
            "request_id", "question", coalesce(cleaned, lit("")).alias("wording")
        )
        .withColumns(
            extract_and_strip(
                _QUOTED_TEXT_PATTERN,
                quoted=regexp_extract(wording, _QUOTED_TEXT_PATTERN, 1),
            )
        )
        .withColumns(
            extract_and_strip(
                _FILTER_CLAUSE_PATTERN,
                filter_name=regexp_extract(wording, _FILTER_CLAUSE_PATTERN, 1),
                filter_value=regexp_extract(wording, _FILTER_CLAUSE_PATTERN, 2),
            )
        )
        .withColumns(
            extract_and_strip(
                whole_word_pattern(name_pattern),
                names=regexp_extract_all(
                    wording, lit(whole_word_pattern(name_pattern))
                ),
            )
        )
        .withColumn("wording", replace_phrases(wording, word_to_digits | {"'s": ""}))
        .withColumn("full_wording", wording)
        .transform(with_period, as_of)
        .withColumns(
            extract_and_strip(
                whole_word_pattern(_CATEGORY_FILTER_PATTERN),
                failure_category=when(~is_negated, category),
                excluded_category=when(is_negated, category),
                causes=regexp_count(
                    wording, lit(whole_word_pattern(_ANY_CATEGORY_PATTERN))
                ),
                asked_limit=regexp_extract(wording, _LIMIT_PATTERN, 1).try_cast("int"),
            )
        )
        .transform(cut_lineage)
    )
    return scoped.join(
        _extract_named_entities(scoped, warehouses), "request_id", "left"
    ).withColumn(
        "has_odd_scope", expr("has_odd_period OR causes > 1 OR names_several IS TRUE")
    )


def _extract_named_entities(questions: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Return the model and warehouse mentioned in each question."""
    warehouse_lookup = warehouses.selectExpr(
        "warehouse_name", "warehouse_name AS name"
    ).distinct()
    model_name = when(isnull("warehouse_name"), col("name"))
    return (
        questions.select("request_id", explode(array_distinct("names")).alias("name"))
        .join(warehouse_lookup, "name", "left")
        .groupBy("request_id")
        .agg(
            F.min(model_name).alias("dbt_model_name"),
            F.min("warehouse_name").alias("warehouse_name"),
            (greatest(count(model_name), count("warehouse_name")) > 1).alias(
                "names_several"
            ),
        )
    )
