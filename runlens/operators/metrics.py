"""The semantic layer: roll-ups of the marts, queried by declared field names or synonyms."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_prepend,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    create_map,
    every,
    explode,
    expr,
    isnull,
    lit,
    lower,
    trim,
    when,
)

from runlens.functions.numbers import GIGABYTES, SECONDS
from runlens.operators.relational import broadcast_if_small
from runlens.session import cut_lineage

FIELD_KINDS = ("dimension", "measure")


@dataclass(frozen=True)
class Measure:
    """An aggregate over a mart column. `column` defaults to the name of the measure."""

    aggregate: Callable[[str], Column]
    synonyms: tuple[str, ...] = ()
    column: str | None = None


@dataclass(frozen=True)
class Mart:
    """The dimensions and measures of a mart, with their synonyms."""

    name: str
    dimensions: Mapping[str, tuple[str, ...]]
    measures: Mapping[str, Measure]

    def synonyms(self, kind: str) -> Mapping[str, tuple[str, ...]]:
        """Return the synonyms of each field of the given kind (`dimension` or `measure`)."""
        if kind == "dimension":
            return self.dimensions
        return {name: measure.synonyms for name, measure in self.measures.items()}

    def resolve(self, kind: str, names: Iterable[str]) -> list[str]:
        """Resolve `names` to distinct field names, ignoring case and surrounding spaces."""
        field_by_alias = {
            alias.lower(): field
            for field, synonyms in self.synonyms(kind).items()
            for alias in (field, *synonyms)
        }
        normalized = [name.strip(" ").lower() for name in names]
        if unknown := [name for name in normalized if name not in field_by_alias]:
            raise ValueError(f"The {self.name} mart has no {kind} {unknown[0]!r}")
        return list(dict.fromkeys(field_by_alias[name] for name in normalized))

    def aggregate(self, name: str) -> Column:
        """Return the aggregate expression for a measure."""
        measure = self.measures[name]
        return measure.aggregate(measure.column or name).alias(name)


# The declared fields of both marts with their synonyms. Averages over health rows are unweighted.
HEALTH = Mart(
    "health",
    dimensions={
        "dbt_model_name": ("model", "model name", "dbt model", "pipeline step"),
        "dbt_materialization": ("materialization", "type", "model type"),
        "warehouse_name": ("warehouse", "compute", "virtual warehouse"),
        "is_slowing_down": ("regression", "getting slower", "performance degradation"),
    },
    measures={
        "total_runs": Measure(F.sum, ("runs", "executions", "invocations")),
        "total_failures": Measure(F.sum, ("failures", "errors", "broken runs")),
        "success_rate_pct": Measure(avg, ("success rate", "reliability", "pass rate")),
        "avg_elapsed_seconds": Measure(
            avg, ("average duration", "average runtime", "how long it takes")
        ),
        "p95_elapsed_seconds": Measure(avg, ("p95", "worst case", "tail latency")),
        "avg_gb_scanned": Measure(
            avg, ("data scanned", "cost", "bytes", "GB", "gigabytes")
        ),
        "health_score": Measure(avg, ("health", "score", "pipeline health", "quality")),
        "spill_run_count": Measure(
            F.sum, ("spill", "disk spill", "memory spill", "warehouse too small")
        ),
    },
)
RUNS = Mart(
    "runs",
    dimensions={
        "dbt_model_name": ("model",),
        "execution_status": ("status", "result", "outcome"),
        "failure_category": ("category", "failure type", "error type", "root cause"),
        "run_date": ("date", "when", "day"),
        "warehouse_name": ("warehouse",),
    },
    measures={
        "total_elapsed_seconds": Measure(SECONDS.mean, ("duration",)),
        "gb_scanned": Measure(GIGABYTES.sum, ("data scanned",)),
        "failure_count": Measure(count_if, ("failures",), column="is_failure"),
    },
)
MARTS = (HEALTH, RUNS)

# Run columns required to compute the fields of `RUNS`.
RUNS_INPUTS = (*RUNS.dimensions, "total_elapsed_seconds", "gb_scanned", "is_failure")

# Columns of a resolved request, excluding `request_id`.
ROLL_UP_COLUMNS = ("dimensions", "measures", "filter_field", "filter_value")


def roll_up(
    df: DataFrame,
    mart: Mart,
    dimensions: Iterable[str],
    measures: Iterable[str],
    where: Column | str | None = None,
) -> DataFrame:
    """Aggregate a mart by dimensions, e.g. `roll_up(health, HEALTH, ["warehouse"], ["pass rate"])`."""
    aggregates = [mart.aggregate(name) for name in mart.resolve("measure", measures)]
    if not aggregates:
        raise ValueError("Name at least one measure")
    filtered = df if where is None else df.filter(where)
    return filtered.groupBy(*mart.resolve("dimension", dimensions)).agg(*aggregates)


def build_declared_fields(spark: SparkSession) -> DataFrame:
    """Return the fields of `MARTS` as a DataFrame in the format of the `semantic_fields` source."""
    fields = [
        {
            "mart": mart.name,
            "field_kind": kind,
            "field_name": name,
            "synonyms": list(synonyms),
        }
        for mart in MARTS
        for kind in FIELD_KINDS
        for name, synonyms in mart.synonyms(kind).items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(fields))


def explode_field_aliases(fields: DataFrame) -> DataFrame:
    """Return one row per field name or synonym, trimmed and lowercased as `alias`."""
    names = array_prepend(coalesce("synonyms", array()), col("field_name"))
    aliases = fields.select(
        "mart", "field_kind", "field_name", explode(names).alias("alias")
    )
    return aliases.withColumn("alias", lower(trim("alias")))


def is_computable() -> Column:
    """Return whether a row of a field table refers to a field defined in `MARTS`."""
    defined_fields = [
        f"{mart.name} {kind} {name}"
        for mart in MARTS
        for kind in FIELD_KINDS
        for name in mart.synonyms(kind)
    ]
    return concat_ws(" ", "mart", "field_kind", "field_name").isin(defined_fields)


def resolve_requests(requests: DataFrame, fields: DataFrame, mart: Mart) -> DataFrame:
    """Return valid requests on `mart` with resolved `dimensions`, `measures` and `filter_field`.

    A request is dropped if any of its field names is null, unknown or ambiguous, or if it has no
    measure.
    """
    field = col("field_name")
    alias_lookup = (
        explode_field_aliases(fields.filter(col("mart") == mart.name))
        .groupBy("mart", "field_kind", "alias")
        .agg(when(F.min(field) == F.max(field), F.min(field)).alias("field_name"))
        .filter(is_computable())
    )

    names_by_role = create_map(
        lit("dimension"),
        "dimension_names",
        lit("measure"),
        "measure_names",
        lit("filter"),
        array_compact(array("filter_name")),
    )
    requested_aliases = (
        requests.filter(col("mart") == mart.name)
        .select(
            "request_id", "filter_value", explode(names_by_role).alias("role", "names")
        )
        .withColumn("alias", explode("names"))
        .withColumn("alias", lower(trim("alias")))
        .withColumn("field_kind", expr("if(role = 'measure', 'measure', 'dimension')"))
    )

    def get_field_for_role(role: str) -> Column:
        return when(col("role") == role, field)

    return (
        requested_aliases.join(alias_lookup, ["field_kind", "alias"], "left")
        .groupBy("request_id", "filter_value")
        .agg(
            collect_set(get_field_for_role("dimension")).alias("dimensions"),
            collect_set(get_field_for_role("measure")).alias("measures"),
            F.max(get_field_for_role("filter")).alias("filter_field"),
            every(field.isNotNull()).alias("is_resolved"),
        )
        .filter("is_resolved AND size(measures) > 0")
        .select("request_id", *ROLL_UP_COLUMNS)
    )


def compute_requested_metrics(
    df: DataFrame, mart: Mart, resolved_requests: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per resolved request, group and measure. Unrequested dimensions are null.

    All requests share one scan of the mart: each distinct combination of grouped and filtered
    dimensions becomes a grouping set, and requests are equi-joined to the aggregated rows.
    `within` adds join keys, restricting each request to the rows that match it on those columns.
    """
    dimensions = list(mart.dimensions)
    requests = cut_lineage(
        resolved_requests.withColumn("grouping_set", _grouping_id(dimensions))
    )
    # Collects at most 2 ** len(dimensions) rows, regardless of the number of requests.
    grouping_ids = sorted(
        bits for (bits,) in requests.select("grouping_set").distinct().collect()
    )
    grouping_sets = [
        [*within, *_grouped_dimensions(dimensions, bits)]
        for bits in grouping_ids or [0]
    ]

    filter_keys = [
        _filter_key(lit(name), col(name).cast("string")) for name in dimensions
    ]
    aggregated = (
        df.groupingSets(grouping_sets, *within, *dimensions)
        .agg(F.grouping_id().alias("grouping_set"), *map(mart.aggregate, mart.measures))
        .withColumn("filter_key", explode(array(lit(""), *filter_keys)))
    )
    request_filter_key = when(isnull("filter_field"), "").otherwise(
        _filter_key(col("filter_field"), col("filter_value"))
    )
    dimension_columns = [
        when(array_contains("dimensions", name), col(name)).alias(name)
        for name in dimensions
    ]
    values = [
        when(col("measure_name") == name, col(name).cast("double"))
        for name in mart.measures
    ]
    keyed_requests = broadcast_if_small(
        requests.withColumn("filter_key", request_filter_key)
    )
    return (
        aggregated.join(keyed_requests, [*within, "grouping_set", "filter_key"])
        .withColumn("measure_name", explode("measures"))
        .select(
            "request_id",
            *dimension_columns,
            "measure_name",
            coalesce(*values).alias("measure_value"),
        )
    )


def health_metrics(
    health: DataFrame, requests: DataFrame, fields: DataFrame
) -> DataFrame:
    """Compute the requested metrics from the health mart."""
    return compute_requested_metrics(
        health, HEALTH, resolve_requests(requests, fields, HEALTH)
    )


def run_level_metrics(
    runs: DataFrame, requests: DataFrame, fields: DataFrame
) -> DataFrame:
    """Compute the requested metrics from the run-level mart."""
    return compute_requested_metrics(
        runs, RUNS, resolve_requests(requests, fields, RUNS)
    )


def _grouping_bits(dimensions: Sequence[str]) -> dict[str, int]:
    """Map each dimension to the bit Spark's `grouping_id` sets when a grouping set excludes it."""
    return {name: 1 << position for position, name in enumerate(reversed(dimensions))}


def _grouping_id(dimensions: Sequence[str]) -> Column:
    used_dimensions = array_compact(array_append("dimensions", col("filter_field")))
    excluded_bits = [
        when(array_contains(used_dimensions, name), 0).otherwise(bit)
        for name, bit in _grouping_bits(dimensions).items()
    ]
    return sum(excluded_bits).cast("long")


def _grouped_dimensions(dimensions: Sequence[str], grouping_id: int) -> list[str]:
    bits = _grouping_bits(dimensions)
    return [name for name in dimensions if not grouping_id & bits[name]]


def _filter_key(field: Column, value: Column) -> Column:
    """Build a `field=value` join key. A null value gives a null key, which matches nothing."""
    return concat(field, lit("="), value)
