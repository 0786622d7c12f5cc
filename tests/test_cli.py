import os
from pathlib import Path

import pytest

from runlens.cli import main
from runlens.sources.store import Store
from runlens.streaming.monitors import ModelStatusJob
from tests.builders import make_failed_run, listed, log


@pytest.fixture
def sources():
    return ["--sources", str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")]


def test_end_to_end_from_build_to_search(spark, sources, tmp_path, capsys):
    store_args = ["--store", str(tmp_path), "--grain", "month"]
    as_of_args = ["--as-of", "2024-03-28T09:00"]
    assert main(["build", *sources, *store_args, *as_of_args]) == 0
    assert "staged_orders" in capsys.readouterr().out
    assert main(["refresh", *sources, *store_args, *as_of_args]) == 0
    assert main(["learn", *sources, *store_args]) == 0
    assert (
        main(["restate", *sources, *store_args, *as_of_args, "--advisor", "learned"])
        == 0
    )
    assert main(["compact", *store_args]) == 0
    assert (
        main(
            [
                "search",
                "undersized machine",
                "--by-meaning",
                "--limit",
                "1",
                *store_args,
            ]
        )
        == 0
    )
    assert "warehouse_too_small" in capsys.readouterr().out
    hits_path = str(tmp_path / "hits")
    assert (
        main(["search", "model", "--limit", "2", *store_args, "--output", hits_path])
        == 0
    )
    assert listed(spark.read.parquet(hits_path), "position") == [(1,), (2,)]
    assert main(["ask", "Failures by warehouse", *store_args]) == 0
    assert "warehouse_name=" in capsys.readouterr().out
    assert main(["report", "slowest_models", *store_args]) == 0
    assert "p95_elapsed_seconds" in capsys.readouterr().out
    assert main(["test", *sources, *store_args]) == 1


def test_stream_processes_files_in_landing_directory(spark, sources, tmp_path):
    landing_dir = str(tmp_path / "landing")
    store_dir = str(tmp_path / "store")
    log(spark, [make_failed_run("a")]).write.parquet(landing_dir)
    assert (
        main(
            [
                "stream",
                "status",
                *sources,
                "--store",
                store_dir,
                "--landing",
                landing_dir,
            ]
        )
        == 0
    )
    assert listed(
        ModelStatusJob(Store(spark, store_dir)).result(), "open_failures"
    ) == [(1,)]


def test_intake_reports_malformed_lines(spark, tmp_path, capsys):
    # Both lines are synthetic; the second is intentionally malformed.
    lines = '{"query_id": "a", "start_time": "2024-03-01T00:00:00"}\n{"cut off'
    (tmp_path / "log.json").write_text(lines)
    assert main(["intake", str(tmp_path / "log.json"), str(tmp_path / "loaded")]) == 0
    assert "cut off" in capsys.readouterr().out
    accepted_df = spark.read.parquet(str(tmp_path / "loaded" / "verdict=accepted"))
    assert listed(accepted_df, "query_id") == [("a",)]


def test_query_respects_as_of_timestamp(spark, sources, capsys):
    assert (
        main(
            ["query", "source_freshness", *sources, "--as-of", "2024-01-01T01:00+01:00"]
        )
        == 0
    )
    assert "true" not in capsys.readouterr().out
