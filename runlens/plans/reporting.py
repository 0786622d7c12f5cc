"""Standard reports over a deployment's stored tables. None of them reads the query log."""

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from runlens.functions.times import start_of_day
from runlens.operators import incident_reports, marts, reports
from runlens.sources.store import Store

Report = Callable[[Store, datetime], DataFrame]


def _of_all_time(report: Callable[..., DataFrame], *tables: str) -> Report:
    return lambda store, _: report(*(getattr(store, name).read() for name in tables))


def _of_last_week(report: Callable[..., DataFrame], *tables: str) -> Report:
    """Create a report that lists and reads only the partitions for the last seven days."""

    def run_report(store: Store, as_of: datetime) -> DataFrame:
        since = start_of_day(as_of) - timedelta(days=7)
        return report(
            *(getattr(store, name).read_since(since) for name in tables), as_of
        )

    return run_report


REPORTS: Mapping[str, Report] = {
    report.__name__: make_report(report, *tables)
    for report, make_report, *tables in (
        (reports.overall_health_ranking, _of_all_time, "model_health"),
        (reports.most_unreliable_models, _of_all_time, "model_health"),
        (reports.slowest_models, _of_all_time, "model_health"),
        (reports.most_expensive_models, _of_all_time, "model_health"),
        (reports.models_getting_slower, _of_all_time, "model_health"),
        (reports.failures_by_category, _of_all_time, "incidents"),
        (reports.failures_last_7_days, _of_last_week, "run_metrics"),
        (reports.category_failure_count, _of_last_week, "incidents"),
        (reports.run_metric_trend, _of_all_time, "run_metrics"),
        (reports.month_over_month_slowdown, _of_all_time, "run_metrics"),
        (marts.daily_health_history, _of_all_time, "run_metrics"),
        (incident_reports.latest_incidents, _of_all_time, "incidents"),
        (incident_reports.model_incident_digest, _of_all_time, "incidents"),
        (incident_reports.top_failing_model_incidents, _of_all_time, "incidents"),
        (
            incident_reports.unhealthiest_model_report,
            _of_all_time,
            "model_health",
            "incidents",
        ),
        (
            incident_reports.unreliable_spilling_models,
            _of_all_time,
            "model_health",
            "incidents",
        ),
        (
            incident_reports.unresolved_failures,
            _of_last_week,
            "run_metrics",
            "incidents",
        ),
    )
}
