"""Generate incident-specific fix suggestions, as opposed to per-category playbook fixes.

Fixes come from a language model if the caller supplies one. Without one, or if its response is
empty, a template is rendered with the incident's details: the object, column or host named in the
error, the elapsed time and the data scanned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    hour,
    lit,
    lpad,
    nullif,
    regexp_substr,
    when,
)

from runlens.functions.numbers import format_decimal
from runlens.functions.text import or_else, render_template, strip_identifiers
from runlens.operators.backends import Backend, write_fixes_with
from runlens.operators.causes import (
    RULES,
    Rule,
    classify_incidents,
    matches_known_phrase,
)
from runlens.operators.incidents import LONG_INSTRUCTION, Advisor

# Cause -> template describing what to check, then what to change.
_FIX_TEMPLATES = {
    "timeout": (
        "Find out what {model} spent {duration} on, starting with {subject}. "
        "Shorten that step or move it away from competing work, and only then raise the time limit."
    ),
    "schema_drift": (
        "Compare {subject} with the columns that the inputs of {model} have today. "
        "Follow the rename or cast the new type, then rebuild the model in full."
    ),
    "logic_error": (
        "Look at how the latest change to {model} handles {subject}. "
        "Correct or guard that expression and try it on one day of data."
    ),
    "warehouse_too_small": (
        "Find the join or sort of {model} that outgrows {warehouse} while reading {volume}. "
        "Aggregate before that step, or run the model {larger}."
    ),
    "warehouse_overloaded": (
        "List what else runs on {warehouse} around {hour}:00 UTC. "
        "Start {model} outside that peak, or add a cluster for it."
    ),
    "missing_object": (
        "Check whether {subject} was dropped, renamed or is built after {model}. "
        "Restore it and declare the dependency so that the build order is right."
    ),
    "permission_denied": (
        "Check which grants the build role has on {subject}. "
        "Have the owner grant what {model} needs, also for future objects, and rerun it."
    ),
    "cost_spike": (
        "Check which filters of {model} fail to skip partitions, as it reads {volume} in "
        "{duration}. {narrower}"
    ),
    "data_quality_failure": (
        "Query the input of {model} for the repeated or missing values behind {subject}. "
        "Set those rows aside, tell the source's owner and add a test that catches them earlier."
    ),
    "network_error": (
        "Check that {warehouse} can reach {subject} again. "
        "Rerun {model}, and give it retries with a growing delay if the fault returns."
    ),
    "unexplained": (
        "Rerun {model} on its own and follow its error, beginning with {subject}. "
        "Compare its code, inputs and grants with the last run that succeeded, and undo the change."
    ),
}

# More specific phrases that take precedence over the standard rules.
_OVERRIDE_RULES = (
    Rule("network_error", ("handshake",)),
    Rule("warehouse_overloaded", ("queue timeout",)),
)
# Keywords that suggest a cause when the error matches none of the standard phrases.
_FALLBACK_RULES = (
    Rule("permission_denied", ("grant", "privilege", "forbidden", "credential")),
    Rule("warehouse_overloaded", ("queue", "waiting", "slots", "concurren")),
    Rule("timeout", ("running time", "time limit", "deadline", "watchdog")),
    Rule("network_error", ("name lookup", "dns", "unreachable", "certificate")),
    Rule("missing_object", ("dropped", "deleted", "no such")),
    Rule(
        "data_quality_failure",
        ("be read as", "convert", "out of range", "not recognized"),
    ),
    Rule("warehouse_too_small", ("disk", "memory")),
    Rule("cost_spike", ("spending", "budget", "quota")),
    Rule("logic_error", ("scalar", "subquery", "aggregate", "group by")),
)
_RULES = (
    *_OVERRIDE_RULES,
    *(Rule(rule.category, rule.phrases) for rule in RULES if rule.phrases),
    *_FALLBACK_RULES,
    *(rule for rule in RULES if rule.condition != "false"),
)

# Warehouse sizes in ascending order.
_WAREHOUSE_SIZES = (
    "X-Small",
    "Small",
    "Medium",
    "Large",
    "X-Large",
    "2X-Large",
    "3X-Large",
    "4X-Large",
)


def specific_advisor(writer: Backend | None = None) -> Advisor:
    """Build a rule-based advisor that gets fixes from `writer`, falling back to templates."""

    def advise(incidents: DataFrame) -> DataFrame:
        templated = _with_composed_fixes(_diagnose_incidents(incidents))
        if writer is None:
            return templated.withColumnRenamed("composed_fix", "fix_suggestion")
        fix = coalesce(nullif("fix_suggestion", lit("")), "composed_fix")
        generated = write_fixes_with(templated, writer, LONG_INSTRUCTION)
        return generated.withColumn("fix_suggestion", fix).drop("composed_fix")

    return advise


def _with_composed_fixes(classified: DataFrame) -> DataFrame:
    """Add `composed_fix`: the cause's template, plus a note if the run also spilled or queued."""
    field_exprs = _fix_template_fields()
    fields = {name: col(f"fact_{name}") for name in field_exprs}
    cause = fields["cause"]
    fix_exprs = [
        when(cause == name, render_template(template, **fields))
        for name, template in _FIX_TEMPLATES.items()
    ]
    secondary_fix = when(
        col("has_spill") & (cause != "warehouse_too_small"),
        render_template("It spilled as well, so try it {larger}.", **fields),
    ).when(
        col("had_queue_wait") & (cause != "warehouse_overloaded"),
        render_template(
            "It also had to queue, so avoid starting it around {hour}:00 UTC.", **fields
        ),
    )
    return (
        classified.withColumns(
            {f"fact_{name}": expr for name, expr in field_exprs.items()}
        )
        .withColumn("composed_fix", concat_ws(" ", coalesce(*fix_exprs), secondary_fix))
        .drop("is_unexplained", *fields.values())
    )


def _diagnose_incidents(incidents: DataFrame) -> DataFrame:
    """Add `failure_category`, and flag failures with no spill or known phrase as `is_unexplained`.

    Identifiers are stripped first so a column like `session_timeout_s` does not match as a timeout.
    """
    message = col("error_message")
    masked = incidents.withColumns(
        {"as_logged": message, "error_message": strip_identifiers(message)}
    )
    failed_without_spill = F.expr("execution_status = 'FAIL' AND has_spill IS NOT TRUE")
    return (
        classify_incidents(masked, _RULES)
        .withColumn(
            "is_unexplained", failed_without_spill & ~matches_known_phrase(_RULES)
        )
        .withColumn("error_message", col("as_logged"))
        .drop("as_logged")
    )


def _fix_template_fields() -> dict[str, Column]:
    """Return an expression for each template field, with generic fallbacks for missing values."""

    def extract_from_error(pattern: str) -> Column:
        return regexp_substr("error_message", lit(pattern))

    subject = coalesce(
        extract_from_error(r"'[^'\n]+'"),
        extract_from_error(r"(?U)\p{L}[\w-]*(\.\p{L}[\w-]*)+"),
        extract_from_error(r"(?U)\p{L}+(_\w+)+"),
        concat(lit("the step that raised error "), "error_code"),
    )
    size_position = array_position(
        lit(list(_WAREHOUSE_SIZES)), col("warehouse_size")
    ).cast("int")
    next_size = when(size_position > 0, get(lit(list(_WAREHOUSE_SIZES)), size_position))
    pruning_advice = when(
        col("dbt_materialization") == "incremental",
        "Tighten its incremental filter and cluster the input by that column.",
    ).otherwise(
        "Filter on the clustering column, and make it incremental if its input only grows."
    )
    duration = concat(format_decimal(col("total_elapsed_seconds"), 0), lit(" s"))
    volume = concat(format_decimal(col("gb_scanned"), 2), lit(" GB"))
    return {
        "cause": F.expr("if(is_unexplained, 'unexplained', failure_category)"),
        "model": or_else("dbt_model_name", "the model"),
        "warehouse": or_else("warehouse_name", "its warehouse"),
        "subject": or_else(subject, "the object it stopped at"),
        "duration": or_else(duration, "its time"),
        "volume": or_else(volume, "its input"),
        "hour": lpad(hour("start_time").cast("string"), 2, "0"),
        "larger": or_else(concat(lit("on size "), next_size), "one warehouse size up"),
        "narrower": pruning_advice,
    }
