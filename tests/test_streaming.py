import random
from dataclasses import dataclass, field

import pytest
from pyspark.errors import StreamingQueryException

from runlens.operators import incidents, marts, outages, search, warehouses
from runlens.plans.search_index import StoredIndex
from runlens.streaming.monitors import FailureBurstsJob, HourlyLoadJob, ModelStatusJob
from runlens.streaming.refresh import (
    INCIDENT_FEED,
    IncidentFeedJob,
    IncidentSearchJob,
    RefreshJob,
    StagedRunsJob,
)
from runlens.streaming.replay import replay_log
from runlens.streaming.runner import start_stream, read_log_stream
from tests.builders import (
    NOW,
    ago,
    make_failed_run,
    collect_by_key,
    listed,
    log,
    run,
    make_staged_runs,
)


def generate_random_rows():
    rng = random.Random(3)
    return [
        run(
            query_id,
            model=rng.choice(["a", "b", None]),
            seconds=rng.choice([1.5, 400, None]),
            start_time=ago(minutes=20 * rng.randrange(150)),
            warehouse_name=rng.choice(["WH", None]),
            execution_status=rng.choice(["SUCCESS", "FAIL", None]),
        )
        for query_id in range(90)
    ]


ROWS = generate_random_rows()
# Out-of-order, overlapping batches, including a duplicate batch and one with no tagged runs.
BATCHES = [ROWS[:50], ROWS[40:], ROWS[40:], [run("untagged", query_tag=None)]]


def apply_batches(spark, job, batches=BATCHES):
    for rows in batches:
        job.apply(log(spark, rows))
    return job.result()


def build_expected_incidents(spark, advisor):
    return incidents.enrich_incidents(
        incidents.incident_candidates(make_staged_runs(spark, ROWS)), advisor
    )


def test_each_run_is_staged_once(spark, store):
    assert listed(apply_batches(spark, StagedRunsJob(store))) == listed(
        make_staged_runs(spark, ROWS)
    )


def test_streaming_marts_match_batch_results(spark, store, advisor):
    runs = make_staged_runs(spark, ROWS)
    health = apply_batches(spark, RefreshJob(store, advisor, NOW))
    assert listed(health) == listed(marts.model_health(runs, NOW))
    expected_metrics = marts.run_metrics(runs, build_expected_incidents(spark, advisor))
    assert listed(store.run_metrics.read()) == listed(expected_metrics)


def test_each_incident_is_published_once(spark, store, advisor):
    expected = listed(build_expected_incidents(spark, advisor), *INCIDENT_FEED.names)
    assert listed(apply_batches(spark, IncidentFeedJob(store, advisor))) == expected


def test_streaming_index_matches_full_rebuild(spark, store, advisor):
    apply_batches(spark, IncidentSearchJob(store, advisor, NOW))
    stored_index = StoredIndex(store).read()
    rebuilt_index = search.build_search_index(build_expected_incidents(spark, advisor))
    assert listed(stored_index.entries()) == listed(rebuilt_index.entries())
    assert listed(stored_index.corpus_statistics) == listed(
        rebuilt_index.corpus_statistics
    )


def test_hourly_load_counts_late_and_duplicate_runs_once(spark, store):
    expected = warehouses.hourly_warehouse_load(make_staged_runs(spark, ROWS))
    assert listed(apply_batches(spark, HourlyLoadJob(store))) == listed(expected)


def test_streaming_failure_bursts_match_batch_results(spark, store):
    expected = outages.failure_bursts(
        make_staged_runs(spark, ROWS).filter("is_failure")
    )
    assert listed(apply_batches(spark, FailureBurstsJob(store))) == listed(expected)


def test_late_failure_merges_bursts_across_midnight(spark, store):
    first_ts, middle_ts, last_ts = (
        ago(hours=9, minutes=minutes) for minutes in (40, 10, -20)
    )
    job = FailureBurstsJob(store)
    initial_failures = [
        make_failed_run("a", start_time=first_ts),
        make_failed_run("c", model="other", start_time=last_ts),
    ]
    assert apply_batches(spark, job, [initial_failures]).count() == 2
    merged_bursts = apply_batches(
        spark, job, [[make_failed_run("b", model=None, start_time=middle_ts)]]
    )
    assert listed(merged_bursts) == [("WH", first_ts, last_ts, 3, 2)]


def test_late_runs_extend_and_truncate_failure_streak(spark, store):
    def apply_and_get_status(*rows):
        result = apply_batches(spark, ModelStatusJob(store), [rows])
        status_columns = (
            "last_status",
            "open_failures",
            "failing_since",
            "is_alerting",
        )
        return collect_by_key(result, *status_columns, by="dbt_model_name")[None]

    def make_failure(hours):
        return make_failed_run(f"f{hours}", model=None, start_time=ago(hours=hours))

    def make_success(hours):
        return run(f"s{hours}", None, start_time=ago(hours=hours))

    assert apply_and_get_status(make_success(9), make_failure(2), make_failure(2)) == (
        "FAIL",
        1,
        ago(hours=2),
        False,
    )
    assert apply_and_get_status(*map(make_failure, (2, 4, 6, 12))) == (
        "FAIL",
        3,
        ago(hours=6),
        True,
    )
    assert apply_and_get_status(make_success(5)) == ("FAIL", 2, ago(hours=4), False)
    assert apply_and_get_status(make_success(2)) == ("SUCCESS", 0, None, False)


@dataclass
class RecordingJob:
    batches: list = field(default_factory=list)

    def apply(self, batch):
        self.batches.append([row.query_id for row in batch.collect()])


def test_replay_delivers_each_row_once_across_micro_batches(spark, tmp_path):
    recorder = RecordingJob()
    replay_log(log(spark, ROWS).coalesce(1), recorder, str(tmp_path))
    assert len(recorder.batches) == 3
    assert sorted(sum(recorder.batches, [])) == sorted(row["query_id"] for row in ROWS)


def test_stream_recovers_from_post_write_failure_without_duplicates(
    spark, store, tmp_path
):
    class FailAfterWriteJob(StagedRunsJob):
        def apply(self, batch):
            super().apply(batch)
            raise RuntimeError("power cut")

    landing_dir = str(tmp_path / "landing")
    checkpoint_dir = str(tmp_path / "checkpoint")
    log(spark, ROWS).write.parquet(landing_dir)
    stream = read_log_stream(spark, landing_dir)
    with pytest.raises(StreamingQueryException, match="power cut"):
        start_stream(
            stream, FailAfterWriteJob(store), checkpoint_dir
        ).awaitTermination()
    start_stream(stream, StagedRunsJob(store), checkpoint_dir).awaitTermination()
    assert listed(store.staged_runs.read()) == listed(make_staged_runs(spark, ROWS))
