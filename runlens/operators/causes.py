"""Rule-based classification of incidents into ten root cause categories."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lower, substring, when

from runlens.functions.text import contains_any

# Valid values of `failure_category`.
CATEGORIES = (
    "timeout",
    "schema_drift",
    "logic_error",
    "warehouse_too_small",
    "warehouse_overloaded",
    "missing_object",
    "permission_denied",
    "cost_spike",
    "data_quality_failure",
    "network_error",
)

# Error messages state the cause first. The rest is mostly stack trace, which causes false matches.
ERROR_HEADLINE_LENGTH = 400

# Run columns required by the default rules.
RULE_INPUTS = ("execution_status", "error_message", "has_spill", "had_queue_wait")


@dataclass(frozen=True)
class Rule:
    """Matches if the error contains any of the lowercase `phrases` or the SQL `condition` is true."""

    category: str
    phrases: tuple[str, ...] = ()
    condition: str = "false"


# The first matching rule applies. Permissions come before missing objects because warehouses
# report a forbidden object as one that "does not exist or is not authorized".
RULES = (
    Rule(
        "permission_denied",
        (
            "not authorized",
            "insufficient privileges",
            "access denied",
            "permission denied",
        ),
    ),
    Rule("timeout", ("timeout", "timed out")),
    Rule(
        "schema_drift",
        ("invalid identifier", "unknown column", "unresolved column", "type mismatch"),
    ),
    Rule("missing_object", ("does not exist", "not found")),
    Rule("data_quality_failure", ("duplicate", "constraint", "null result")),
    Rule("network_error", ("connection", "network", "socket")),
    Rule("logic_error", ("division by zero", "syntax error", "ambiguous")),
    Rule("warehouse_too_small", ("out of memory",), condition="has_spill"),
    Rule("warehouse_overloaded", condition="had_queue_wait"),
    Rule("logic_error", condition="execution_status = 'FAIL'"),
    Rule("cost_spike", condition="true"),
)


def error_headline() -> Column:
    """Return the prefix of `error_message` used in incident descriptions and rule matching."""
    return substring("error_message", 1, ERROR_HEADLINE_LENGTH)


def matches_known_phrase(rules: Sequence[Rule] = RULES) -> Column:
    """Return whether the error contains a rule phrase, meaning its category is not a fallback."""
    phrases = [phrase for rule in rules for phrase in rule.phrases]
    return contains_any(lower(error_headline()), phrases).eqNullSafe(True)


def classify_incidents(
    incidents: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add `failure_category`. Phrases are matched against the error message, not the model name."""
    headline = col("headline")
    rule_matches = [
        when(contains_any(headline, rule.phrases) | expr(rule.condition), rule.category)
        for rule in rules
    ]
    return (
        incidents.withColumn("headline", lower(error_headline()))
        .withColumn("failure_category", coalesce(*rule_matches))
        .drop("headline")
    )
