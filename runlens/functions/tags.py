"""Serialization and parsing of the JSON query tags that identify a build's logged statements."""

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    lit,
    regexp_replace,
    split,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    xxhash64,
)

# Spark's JSON reader accepts non-standard JSON unless these options are disabled.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps tag keys to output columns, in the order the build tool writes the keys.
TAG_COLUMNS = {
    "app": "tag_app",
    "dbt_version": "dbt_version",
    "project_name": "dbt_project_name",
    "target_name": "dbt_target",
    "node_id": "dbt_node_id",
    "node_name": "dbt_model_name",
    "node_resource_type": "dbt_resource_type",
    "materialized": "dbt_materialization",
    "invocation_id": "dbt_invocation_id",
    "full_refresh": "is_full_refresh",
}

# Tag keys written by this library, in order.
WRITTEN_KEYS = ("app", "node_name", "node_resource_type", "invocation_id")

# Java regex uses a lookup table for explicitly listed characters, which is faster than ranges.
_PLAIN_STRING_PATTERN = f'"([{ascii_letters}{digits}_. -]+)"'
_WHITESPACE_PATTERN = r"[ \n]*"


def serialize_tag(
    app: str, node_name: Column, resource_type: Column, invocation_id: Column
) -> Column:
    """Serialize a node's tag as compact, escaped JSON. Null values are written as JSON null."""
    values = (lit(app), node_name, resource_type, invocation_id)
    fields = [value.alias(key) for key, value in zip(WRITTEN_KEYS, values, strict=True)]
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def may_contain(text: Column, value: str) -> Column:
    """Check for `value` or an escape, as a cheap prefilter to skip parsing most unrelated tags."""
    return contains(text, lit(value)) | contains(text, lit("\\"))


def extract_plain_tag_values(tag: Column) -> Column:
    """Extract a plain tag's values in `TAG_COLUMNS` order, with empty strings for missing keys.

    A plain tag has the standard keys in order and needs no escaping. Nearly all tags are plain, and
    a regex match is much cheaper than JSON parsing. Any other text yields only empty strings.
    """
    value_patterns = dict.fromkeys(TAG_COLUMNS, _PLAIN_STRING_PATTERN) | {
        "full_refresh": "(true|false)"
    }
    app_field, *optional_fields = (
        f'{_WHITESPACE_PATTERN}"{key}": ?{pattern}'
        for key, pattern in value_patterns.items()
    )
    body_pattern = app_field + "".join(f"(?:,{field})?" for field in optional_fields)
    replacement = ",".join(f"${group}" for group in range(1, len(value_patterns) + 1))
    return split(
        regexp_replace(
            tag,
            rf"(?s)\A(?:\{{{body_pattern}{_WHITESPACE_PATTERN}\}}\z|.*)",
            replacement,
        ),
        ",",
    )


def is_json_object(text: Column) -> Column:
    """Check whether `text` is a single well-formed JSON object with no duplicate keys.

    Spark's parser ignores trailing content, so the text is wrapped in an array with its hash as a
    sentinel. The sentinel parses as the second element only if the text is exactly one value.
    """
    sentinel = xxhash64(text)
    parsed = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    ends_with_brace = text.endswith("}") | text.rlike(r"\}\s+\z")
    return ends_with_brace & try_variant_get(parsed, "$[1]", "long").eqNullSafe(
        sentinel
    )
