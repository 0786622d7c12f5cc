"""Column expressions for formatting, matching and tokenizing text."""

import re
from collections.abc import Collection
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sort_array,
    trim,
)


def render_template(template: str, **fields: Column) -> Column:
    """Fill the `{name}` placeholders of a template. The result is null if any used field is null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append(fields[name])
    return concat(*parts)


def or_else(value: Column | str, fallback: str) -> Column:
    """Replace nulls in `value` with the string literal `fallback`."""
    return coalesce(value, lit(fallback))


def contains_any(text: Column, phrases: Collection[str]) -> Column:
    """Check whether `text` contains any of `phrases` as a case-sensitive literal substring."""
    return (
        rlike(text, lit("|".join(map(re.escape, phrases)))) if phrases else lit(False)
    )


def terms(text: Column | str) -> Column:
    """Split `text` into lowercase Unicode alphanumeric tokens, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)


def distinct_words(text: Column | str) -> Column:
    """Return the sorted, distinct, lowercase words (sequences of Unicode letters) in `text`."""
    return sort_array(
        array_distinct(regexp_extract_all(lower(text), lit(r"\p{L}+"), 0))
    )


def strip_identifiers(text: Column) -> Column:
    """Remove quoted values and identifiers such as `core.network_stats` from `text`.

    They indicate an error's location rather than its cause.
    """
    return regexp_replace(text, r"'[^']*'|(?<!\S)\S*?[_.\d]\S+", " ")


def error_signature(message: Column | str) -> Column:
    """Normalize an error by masking quoted names and numbers, which vary between occurrences."""
    masked = regexp_replace(lower(message), "'[^']*'", "?")
    masked = regexp_replace(masked, "[0-9]+", "#")
    return trim(regexp_replace(masked, r"\s+", " "))
