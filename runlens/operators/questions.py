"""Answer a table of natural-language questions from the reports, marts and incidents.

Exact lookups return every match unless the question specifies a limit. Only ranked searches and
top-k reports have a default limit. See `routing` for how questions are parsed.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    every,
    expr,
    isnotnull,
    lit,
    nullif,
    when,
)

from runlens import schemas
from runlens.functions.text import or_else
from runlens.operators import lookup, meaning, metrics
from runlens.operators.incident_reports import newest_first, with_resolution
from runlens.operators.meaning import SemanticIndex
from runlens.operators.metrics import HEALTH, RUNS, Mart
from runlens.operators.ordering import with_group_row_number
from runlens.operators.relational import (
    create_empty_df,
    union_all,
    with_missing_columns,
)
from runlens.operators.report_answers import (
    FACTS_SCHEMA,
    ReportTables,
    build_report_facts,
)
from runlens.operators.routing import route_questions
from runlens.operators.search import DEFAULT_LIMIT
from runlens.session import as_work_table, cut_lineage

# The run columns that questions can ask about.
RUNS_INPUTS = (*metrics.RUNS_INPUTS, "dbt_resource_type", "start_time")

_FILTERED_COLUMNS = schemas.select_fields(
    schemas.INCIDENTS, *lookup.ATTRIBUTES, "start_time"
)
_HAS_FILTER = " OR ".join(f"{name} IS NOT NULL" for name in lookup.FILTERS)
_IS_NOT_EXCLUDED = "(failure_category = excluded_category) IS NOT TRUE"


def answer_questions(
    questions: DataFrame,
    fields: DataFrame,
    health: DataFrame,
    runs: DataFrame,
    incidents: DataFrame,
    as_of: datetime,
    meaning_index: Callable[[], SemanticIndex] | None = None,
) -> DataFrame:
    """Return one row per fact that answers a question, or one row of nulls if there are none.

    `source` identifies the report, mart or incidents table, and `subject` the group or incident.
    Metrics are returned in `measure_name` and `value`, and incident summaries in `detail`.
    `meaning_index` is called only if a question needs semantic search; if omitted, an index is
    built on demand.
    """
    routed_df = route_questions(questions, fields, warehouses=health, as_of=as_of)
    routed_df = as_work_table(_with_filters(routed_df))
    intents = {
        intent for (intent,) in routed_df.select("intent").dropna().distinct().collect()
    }
    tables, fact_dfs = ReportTables(health, runs, incidents), [
        create_empty_df(questions.sparkSession, FACTS_SCHEMA)
    ]

    def filter_by_intent(*intent_names: str) -> DataFrame:
        return routed_df.filter(col("intent").isin(*intent_names))

    lookup_requests_df = filter_by_intent("list", "count")
    if "roll_up" in intents:
        roll_up_facts_df = _build_roll_up_facts(filter_by_intent("roll_up"), tables)
        lookup_requests_df = lookup_requests_df.unionByName(
            _expand_by_ranked_model(filter_by_intent("roll_up"), roll_up_facts_df)
        )
        fact_dfs.append(roll_up_facts_df)
    if not lookup_requests_df.isEmpty():
        fact_dfs += _build_incident_facts(lookup_requests_df, tables)
    if "search" in intents:
        index = (
            meaning_index()
            if meaning_index
            else meaning.build_semantic_index(incidents)
        )
        fact_dfs.append(_build_search_facts(filter_by_intent("search"), index))
    for report_name in sorted(intents - {"roll_up", "list", "count", "search"}):
        fact_dfs.append(
            build_report_facts(report_name, filter_by_intent(report_name), tables)
        )

    answers_df = union_all(
        *(with_missing_columns(df, FACTS_SCHEMA).to(FACTS_SCHEMA) for df in fact_dfs)
    )
    return routed_df.select("request_id", "question", "route").join(
        answers_df, "request_id", "left"
    )


def _with_filters(requests: DataFrame) -> DataFrame:
    """Add all search request filter columns. Lookups require a filter, even if it is a catch-all."""
    counts_failures = expr("measures = array('failure_count') AND filter_name = ''")
    is_exact = col("intent").isin("list", "count")
    only_failures = when(is_exact, col("only_failures")).otherwise(
        counts_failures & expr("direction IS NULL OR direction < 0")
    )
    needs_lookup = is_exact | isnotnull("excluded_category")
    default_since_time = when(needs_lookup, expr("TIMESTAMP_NTZ '1900-01-01'"))
    filters = {
        "execution_status": when(only_failures, "FAIL"),
        "since_time": coalesce("since_time", default_since_time),
    }
    return with_missing_columns(requests.withColumns(filters), schemas.SEARCH_REQUESTS)


def _build_roll_up_facts(requests: DataFrame, tables: ReportTables) -> DataFrame:
    marts = {HEALTH.name: (HEALTH, tables.health), RUNS.name: (RUNS, tables.runs)}
    # Collects at most four rows: each mart, with and without filters.
    request_groups = requests.selectExpr("mart", _HAS_FILTER).distinct().collect()
    facts_df = union_all(
        *(
            _build_metric_facts(*marts[name], requests, has_filter)
            for name, has_filter in request_groups
        )
    )
    return _rank_if_requested(cut_lineage(facts_df), requests)


def _build_metric_facts(
    mart: Mart, df: DataFrame, requests: DataFrame, has_filter: bool
) -> DataFrame:
    """Compute the requested roll-ups of a mart. Unfiltered requests share their aggregations."""
    mart_requests_df = requests.filter(
        (col("mart") == mart.name) & (expr(_HAS_FILTER) == has_filter)
    )
    roll_ups_df = mart_requests_df.select("request_id", *metrics.ROLL_UP_COLUMNS)
    if has_filter:
        df = with_missing_columns(df, _FILTERED_COLUMNS)
        filtered_df = lookup.join_matching_requests(
            df, mart_requests_df, ["excluded_category"]
        ).filter(_IS_NOT_EXCLUDED)
        metrics_df = metrics.compute_requested_metrics(
            filtered_df, mart, roll_ups_df, within=["request_id"]
        )
    else:
        metrics_df = metrics.compute_requested_metrics(df, mart, roll_ups_df)
    return metrics_df.join(roll_ups_df, "request_id").select(
        "request_id",
        lit(mart.name).alias("source"),
        _group_label(mart).alias("subject"),
        col("dbt_model_name").alias("listed_model"),
        "measure_name",
        col("measure_value").alias("value"),
    )


def _group_label(mart: Mart) -> Column:
    labels = [
        when(
            array_contains("dimensions", name),
            concat(lit(f"{name}="), or_else(col(name).cast("string"), "null")),
        )
        for name in mart.dimensions
    ]
    return or_else(nullif(concat_ws(", ", *labels), lit("")), "overall")


def _rank_if_requested(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """For questions that ask for a ranking, add each group's `position` and apply any limit."""
    ranking_requests_df = requests.filter("direction IS NOT NULL")
    if ranking_requests_df.isEmpty():
        return facts.withColumn("position", lit(None).cast("int"))
    is_ranking_measure = col("measure_name") == col("ranked_by")
    groups_df = (
        facts.join(ranking_requests_df, "request_id")
        .groupBy("request_id", "limit", "subject")
        .agg(
            F.max(when(is_ranking_measure, col("value") * col("direction"))).alias(
                "key"
            ),
            every(
                is_ranking_measure | expr("NOT needs_every_measure OR value > 0")
            ).alias("fits"),
        )
        .filter("fits")
    )
    top_groups_df = (
        with_group_row_number(
            groups_df, ["request_id"], [asc_nulls_last("key"), "subject"]
        )
        .filter("(position > limit) IS NOT TRUE")
        .select("request_id", "subject", "position")
    )
    return facts.join(top_groups_df, ["request_id", "subject"]).unionByName(
        facts.join(ranking_requests_df, "request_id", "left_anti"),
        allowMissingColumns=True,
    )


def _expand_by_ranked_model(requests: DataFrame, roll_up_facts: DataFrame) -> DataFrame:
    """Expand roll-up requests that also ask for incidents into one lookup per ranked model."""
    ranked_models_df = (
        roll_up_facts.select("request_id", "listed_model").dropna().distinct()
    )
    overrides = {
        "dbt_model_name": col("listed_model"),
        "execution_status": when(col("only_failures"), "FAIL"),
        "asked_limit": lit(None),
    }
    expanded_df = requests.filter("route = 'both'").join(ranked_models_df, "request_id")
    return expanded_df.withColumns(overrides).drop("listed_model")


def _build_incident_facts(requests: DataFrame, tables: ReportTables) -> list[DataFrame]:
    """Return the incidents that match each request's filters, newest first, or their count."""
    passthrough_columns = ["intent", "asked_limit", "only_open", "excluded_category"]
    matches_df = lookup.join_matching_requests(
        tables.incidents, requests, passthrough_columns
    ).filter(_IS_NOT_EXCLUDED)
    if not requests.filter("only_open").isEmpty():
        matches_df = with_resolution(matches_df, tables.runs).filter(
            "NOT (only_open AND is_resolved)"
        )

    details_df = matches_df.filter("intent != 'count'").select(
        "request_id", "asked_limit", "start_time", "query_id", "incident_summary"
    )
    ranked_df = with_group_row_number(details_df, ["request_id"], newest_first())
    counts_df = (
        requests.filter("intent = 'count'")
        .join(
            matches_df.filter("intent = 'count'").groupBy("request_id").count(),
            "request_id",
            "left",
        )
        .selectExpr(
            "request_id",
            "'incidents' AS source",
            "'overall' AS subject",
            "if(only_failures, 'failure_count', 'incident_count') AS measure_name",
            "double(coalesce(count, 0)) AS value",
        )
    )
    return [
        _hits_to_facts(ranked_df.filter("(position > asked_limit) IS NOT TRUE")),
        counts_df,
    ]


def _build_search_facts(requests: DataFrame, index: SemanticIndex) -> DataFrame:
    searches_df = requests.selectExpr(
        "request_id",
        "if(quoted = '', question, quoted) AS query",
        f"coalesce(asked_limit, {DEFAULT_LIMIT}) AS hit_limit",
    )
    return _hits_to_facts(
        meaning.search_semantic_index(index, searches_df, ("incident_summary",))
    )


def _hits_to_facts(hits: DataFrame) -> DataFrame:
    return hits.selectExpr(
        "request_id",
        "'incidents' AS source",
        "position",
        "concat('query_id=', query_id) AS subject",
        "incident_summary AS detail",
    )
