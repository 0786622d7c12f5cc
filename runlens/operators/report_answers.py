"""Convert the standard reports to fact rows that answer questions: one per measure or incident."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
)

from runlens import schemas
from runlens.functions.text import or_else
from runlens.operators import incident_reports, reports
from runlens.operators.marts import HEALTH_KEYS
from runlens.operators.ordering import with_row_number
from runlens.operators.relational import with_missing_columns
from runlens.schemas import DOUBLE, INT, LONG, TEXT
from runlens.session import cut_lineage

FACTS_SCHEMA = schemas.build_schema(
    request_id=LONG,
    source=TEXT,
    position=INT,
    subject=TEXT,
    measure_name=TEXT,
    value=DOUBLE,
    detail=TEXT,
)

_MODEL_COLUMN = "dbt_model_name"


@dataclass(frozen=True)
class ReportTables:
    """The input tables used to answer questions."""

    health: DataFrame
    runs: DataFrame
    incidents: DataFrame


def build_report_facts(
    report_name: str, questions: DataFrame, tables: ReportTables
) -> DataFrame:
    """Run a report once and return its fact rows for every question that requests it.

    A question's limit overrides the report's default. For single-model reports, the limit applies
    to the number of incidents.
    """
    if report_name == "model_health_lookup":
        matched = tables.health.join(
            questions.select("request_id", _MODEL_COLUMN), _MODEL_COLUMN
        )
        facts = _unpivot_measures(
            matched.drop("first_run_at", "last_run_at"), *HEALTH_KEYS
        )
    else:
        build_facts, limit_column, default_limit = _REPORTS[report_name]
        limits = questions.select(
            "request_id",
            coalesce(limit_column, lit(default_limit)).alias("limit"),
            "intent",
        )
        (max_limit,) = limits.agg(F.max("limit")).first()
        report_facts = build_facts(tables, max_limit).withColumn(
            "intent", lit(report_name)
        )
        facts = report_facts.join(limits, "intent").filter(
            "(position > limit) IS NOT TRUE"
        )
    return with_missing_columns(
        facts.withColumn("source", lit(report_name)), FACTS_SCHEMA
    ).to(FACTS_SCHEMA)


def _unpivot_measures(df: DataFrame, *keys: str) -> DataFrame:
    """Unpivot the measure columns into rows, combining `keys` into the `subject` label."""
    labels = (
        concat(lit(f"{key}="), or_else(col(key).cast("string"), "null")) for key in keys
    )
    id_columns = [name for name in df.columns if name in FACTS_SCHEMA.names]
    measures = [
        col(name).cast("double") for name in df.drop(*keys, *id_columns).columns
    ]
    labelled = df.select(
        *id_columns, concat_ws(", ", *labels).alias("subject"), *measures
    )
    return labelled.unpivot([*id_columns, "subject"], None, "measure_name", "value")


def _build_ranked_facts(sorted_report: DataFrame) -> DataFrame:
    indexed = cut_lineage(
        sorted_report.withColumn("place", monotonically_increasing_id())
    )
    return _unpivot_measures(
        with_row_number(indexed, ["place"], "position").drop("place"), _MODEL_COLUMN
    )


def _build_facts_with_incidents(report: DataFrame, *keys: str) -> DataFrame:
    """Build facts from a single-model report that repeats its measures on every incident row."""
    report = cut_lineage(report)
    measures = report.select(
        report.columns[: report.columns.index("position")]
    ).distinct()
    incidents = report.filter("query_id IS NOT NULL").selectExpr(
        "position",
        "concat('query_id=', query_id) AS subject",
        "concat_ws(' ', failure_category || ':', error_message, 'Fix: ' || fix_suggestion) detail",
    )
    return _unpivot_measures(measures, *keys).unionByName(
        incidents, allowMissingColumns=True
    )


def _build_spilling_model_facts(tables: ReportTables, _: int | None) -> DataFrame:
    models = incident_reports.unreliable_spilling_models(
        tables.health, tables.incidents
    )
    models = with_row_number(
        models, reports.health_sort_order(asc("success_rate_pct")), "position"
    )
    with_detail = models.withColumn("detail", array_join("fix_suggestions", " "))
    return _unpivot_measures(with_detail.drop("fix_suggestions"), *HEALTH_KEYS)


def _build_monthly_slowdown_facts(tables: ReportTables, _: int | None) -> DataFrame:
    order = [desc("run_month"), desc_nulls_last("pct_change"), _MODEL_COLUMN]
    monthly = with_row_number(
        reports.month_over_month_slowdown(tables.runs), order, "position"
    )
    return _unpivot_measures(monthly, _MODEL_COLUMN, "run_month")


def _make_top_k_builder(
    report_fn: Callable[..., DataFrame],
) -> Callable[[ReportTables, int], DataFrame]:
    return lambda tables, k: _build_ranked_facts(report_fn(tables.health, k=k))


def _build_slowdown_facts(tables: ReportTables, _: int | None) -> DataFrame:
    return _build_ranked_facts(reports.models_getting_slower(tables.health))


def _build_health_ranking_facts(tables: ReportTables, _: int | None) -> DataFrame:
    return _unpivot_measures(
        reports.overall_health_ranking(tables.health), _MODEL_COLUMN
    )


def _build_unhealthiest_model_facts(tables: ReportTables, k: int) -> DataFrame:
    report = incident_reports.unhealthiest_model_report(
        tables.health, tables.incidents, k
    )
    return _build_facts_with_incidents(report, *HEALTH_KEYS)


def _build_top_failing_model_facts(tables: ReportTables, k: int) -> DataFrame:
    return _build_facts_with_incidents(
        incident_reports.top_failing_model_incidents(tables.incidents, k), _MODEL_COLUMN
    )


# Report name -> (fact builder, question column that holds the limit, default limit).
_REPORTS: Mapping[
    str, tuple[Callable[[ReportTables, int], DataFrame], str, int | None]
] = {
    "most_unreliable_models": (
        _make_top_k_builder(reports.most_unreliable_models),
        "limit",
        10,
    ),
    "slowest_models": (_make_top_k_builder(reports.slowest_models), "limit", 10),
    "most_expensive_models": (
        _make_top_k_builder(reports.most_expensive_models),
        "limit",
        10,
    ),
    "models_getting_slower": (_build_slowdown_facts, "limit", None),
    "overall_health_ranking": (_build_health_ranking_facts, "asked_limit", None),
    "month_over_month_slowdown": (_build_monthly_slowdown_facts, "asked_limit", None),
    "unreliable_spilling_models": (_build_spilling_model_facts, "asked_limit", None),
    "unhealthiest_model_report": (_build_unhealthiest_model_facts, "asked_limit", 5),
    "top_failing_model_incidents": (_build_top_failing_model_facts, "asked_limit", 5),
}
