"""Monitor SQL builds from their query log."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from runlens.functions.times import GRAINS
from runlens.learning.categories import description_classifier
from runlens.operators import meaning, metrics, quality, questions, search
from runlens.operators.backends import classifier_advisor
from runlens.operators.fix_writing import specific_advisor
from runlens.operators.incidents import Advisor, playbook_advisor
from runlens.plans import refresh, restatements, training
from runlens.plans.reporting import REPORTS
from runlens.plans.search_index import (
    StoredIndex,
    StoredSemanticIndex,
    index_pending_incidents,
)
from runlens.queries.registry import all_queries
from runlens.session import start_session
from runlens.sources.catalog import (
    read_optional_source,
    read_query_history,
    read_source,
    sources_in,
)
from runlens.sources.intake import load_log_export
from runlens.sources.store import DEFAULT_BUCKETS, DEFAULT_GRAIN, Store
from runlens.streaming.monitors import FailureBurstsJob, HourlyLoadJob, ModelStatusJob
from runlens.streaming.refresh import (
    IncidentFeedJob,
    IncidentSearchJob,
    RefreshJob,
    StagedRunsJob,
)
from runlens.streaming.runner import start_stream, read_log_stream

_JOBS_WITH_ADVISOR = {
    "refresh": partial(RefreshJob, keeps_search_index=True),
    "feed": IncidentFeedJob,
    "search": IncidentSearchJob,
}
_JOBS_WITHOUT_ADVISOR = {
    "staging": StagedRunsJob,
    "load": HourlyLoadJob,
    "status": ModelStatusJob,
    "bursts": FailureBurstsJob,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 1 if a data test failed, else 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("runlens").setLevel(logging.INFO)
    return args.run(start_session(f"runlens {args.command}"), args) or 0


def _run_intake(spark: SparkSession, args: Namespace) -> None:
    """Load a JSON export of the log, and list the lines that were quarantined."""
    _write_or_show(load_log_export(spark, args.files, args.target).quarantined, args)


def _run_build(spark: SparkSession, args: Namespace) -> None:
    """Build the staging table and both marts."""
    _write_or_show(
        refresh.build_all_models(
            _store(spark, args), args.sources, _resolve_as_of(args)
        ),
        args,
    )


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Run one refresh cycle and index its new incidents."""
    store = _store(spark, args)
    history = read_query_history(spark, args.sources)
    advisor = _build_advisor(spark, args)
    as_of = _resolve_as_of(args)
    if args.problems_only:
        refresh.problem_refresh(store, history, advisor, as_of)
    else:
        overlap = timedelta(hours=args.overlap_hours)
        refresh.incremental_refresh(store, history, advisor, as_of, overlap)
    index_pending_incidents(store)


def _run_restate(spark: SparkSession, args: Namespace) -> None:
    """Apply restated log rows to all stored tables."""
    resends = read_source(spark, args.sources, "query_resends")
    restatements.apply_restatements(
        _store(spark, args), resends, _build_advisor(spark, args), _resolve_as_of(args)
    )


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact accumulated restatements into the partitions to speed up reads."""
    restatements.compact(_store(spark, args))


def _run_learn(spark: SparkSession, args: Namespace) -> None:
    """Train the classifier on incident reviews and semantic search on the search log."""
    store = _store(spark, args)
    training.train_description_model(
        store, read_optional_source(spark, args.sources, "incident_reviews")
    )
    StoredSemanticIndex(store).learn(
        read_optional_source(spark, args.sources, "search_log")
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the log files that land in a folder."""
    store = _store(spark, args)
    if args.job in _JOBS_WITH_ADVISOR:
        job = _JOBS_WITH_ADVISOR[args.job](store, _build_advisor(spark, args))
    else:
        job = _JOBS_WITHOUT_ADVISOR[args.job](store)
    stream = read_log_stream(spark, args.landing, args.files_per_batch)
    start_stream(
        stream, job, store.location(f"streams/{args.job}"), args.every
    ).awaitTermination()


def _run_test(spark: SparkSession, args: Namespace) -> int:
    """Run the declared data tests on the built models."""
    models = refresh.publish_model_views(_store(spark, args), args.sources)
    results = quality.run_data_tests(models, quality.DECLARED_TESTS).cache()
    _write_or_show(results, args)
    return 0 if results.filter("NOT passed").isEmpty() else 1


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Run a standard report on the stored tables."""
    _write_or_show(REPORTS[args.name](_store(spark, args), _resolve_as_of(args)), args)


def _run_search(spark: SparkSession, args: Namespace) -> None:
    """Search the stored index."""
    request = to_json(
        struct(lit(args.text).alias("query"), lit(args.limit).alias("limit"))
    )
    requests = spark.range(1).toDF("request_id").withColumn("request_json", request)
    store = _store(spark, args)
    if args.by_meaning:
        parsed_requests = search.parse_requests(requests)
        hits = meaning.search_semantic_index(
            StoredSemanticIndex(store).read(), parsed_requests
        )
    else:
        hits = search.search_incidents(StoredIndex(store).read(), requests)
    _write_or_show(hits.drop("request_id").orderBy("position"), args)


def _run_ask(spark: SparkSession, args: Namespace) -> None:
    """Answer a natural-language question from the stored marts and incidents."""
    store = _store(spark, args)
    answers = questions.answer_questions(
        spark.range(1).toDF("request_id").withColumn("question", lit(args.question)),
        metrics.build_declared_fields(spark),
        health=store.model_health.read(),
        runs=store.run_metrics.read(),
        incidents=store.incidents.read(),
        as_of=_resolve_as_of(args),
        meaning_index=StoredSemanticIndex(store).read,
    )
    _write_or_show(
        answers.drop("request_id", "question").orderBy("source", "position", "subject"),
        args,
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a registered query directly on the source tables."""
    query = all_queries()[args.name]
    options = (
        {"as_of": _resolve_as_of(args)}
        if "as_of" in inspect.signature(query).parameters
        else {}
    )
    _write_or_show(query(spark, args.source_dir, **options), args)


def _store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, args.store, args.grain, buckets=args.buckets)


def _build_advisor(spark: SparkSession, args: Namespace) -> Advisor:
    if args.advisor == "specific":
        return specific_advisor()
    playbook = read_source(spark, args.sources, "fix_playbook")
    if args.advisor == "learned":
        model = training.load_description_model(_store(spark, args))
        return classifier_advisor(description_classifier(model), playbook)
    return playbook_advisor(playbook)


def _resolve_as_of(args: Namespace) -> datetime:
    return args.as_of or datetime.now(UTC)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    source_opts, store_opts, advisor_opts, time_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    advisors = ("playbook", "specific", "learned")
    advisor_opts.add_argument(
        "--advisor", choices=advisors, default="playbook", help="causes and fixes"
    )
    source_opts.add_argument(
        "--sources", required=True, type=sources_in, help="folder of the sources"
    )
    store_opts.add_argument(
        "--store", required=True, help="folder of the stored tables"
    )
    store_opts.add_argument(
        "--grain", choices=GRAINS, default=DEFAULT_GRAIN, help="their partitions"
    )
    store_opts.add_argument(
        "--buckets", type=int, default=DEFAULT_BUCKETS, help="of tables by model"
    )
    time_opts.add_argument(
        "--as-of", type=datetime.fromisoformat, help="reporting time, in ISO 8601"
    )
    output_opts.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_opts.add_argument(
        "--rows", type=int, default=20, help="otherwise print this many rows"
    )

    parser = argparse.ArgumentParser(prog="runlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    intake_cmd = add_command("intake", _run_intake, output_opts)
    intake_cmd.add_argument("files", help="folder of the JSON-lines files")
    intake_cmd.add_argument(
        "target", help="new folder for the accepted and the quarantined rows"
    )
    add_command("build", _run_build, source_opts, store_opts, time_opts, output_opts)
    refresh_cmd = add_command(
        "refresh", _run_refresh, source_opts, store_opts, advisor_opts, time_opts
    )
    refresh_cmd.add_argument(
        "--overlap-hours", type=float, default=24, help="reread behind the mark"
    )
    refresh_cmd.add_argument(
        "--problems-only", action="store_true", help="stage only failed or slow"
    )
    add_command(
        "restate", _run_restate, source_opts, store_opts, advisor_opts, time_opts
    )
    add_command("compact", _run_compact, store_opts)
    add_command("learn", _run_learn, source_opts, store_opts)
    stream_cmd = add_command(
        "stream", _run_stream, source_opts, store_opts, advisor_opts
    )
    stream_cmd.add_argument(
        "job", choices=[*_JOBS_WITH_ADVISOR, *_JOBS_WITHOUT_ADVISOR]
    )
    stream_cmd.add_argument(
        "--landing", required=True, help="folder in which Parquet log files arrive"
    )
    stream_cmd.add_argument(
        "--every", help="keep running at this interval, such as '1 hour'"
    )
    stream_cmd.add_argument(
        "--files-per-batch", type=int, help="split a backlog into smaller batches"
    )
    add_command("test", _run_test, source_opts, store_opts, output_opts)
    report_cmd = add_command("report", _run_report, store_opts, time_opts, output_opts)
    report_cmd.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="%(choices)s"
    )
    search_cmd = add_command("search", _run_search, store_opts, output_opts)
    search_cmd.add_argument("text")
    search_cmd.add_argument("--limit", type=int, default=search.DEFAULT_LIMIT)
    search_cmd.add_argument(
        "--by-meaning", action="store_true", help="also find other wordings"
    )
    add_command("ask", _run_ask, store_opts, time_opts, output_opts).add_argument(
        "question"
    )
    query_cmd = add_command("query", _run_query, time_opts, output_opts)
    query_cmd.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query_cmd.add_argument(
        "--sources", dest="source_dir", required=True, help="folder of the sources"
    )
    return parser
