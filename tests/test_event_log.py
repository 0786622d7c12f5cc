import json
import subprocess
import sys
from datetime import UTC, datetime
from pathlib import Path

from runlens import schemas
from runlens.operators import marts, staging
from runlens.sources import event_log
from tests.builders import make_df, collect_by_key

SQL_EVENT_PREFIX = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecution"

TAGGED_APP_SCRIPT = """
import contextlib, sys
from runlens.session import start_session
from runlens.sources.event_log import tagged_as

logs, table = sys.argv[1:]
config = {"spark.master": "local[1]", "spark.eventLog.enabled": "true", "spark.eventLog.dir": logs}
spark = start_session("tagged", config)
with tagged_as(spark, "numbers", "build-1"):
    spark.range(1000).write.parquet(table)
with tagged_as(spark, "ratios", "build-1"), contextlib.suppress(Exception):
    spark.range(3).selectExpr("1 / id").collect()
spark.range(5).collect()
spark.stop()
"""


def start(execution, time=1000):
    return {"Event": f"{SQL_EVENT_PREFIX}Start", "executionId": execution, "time": time}


def end(execution, time, error=None):
    return {
        **start(execution, time),
        "Event": f"{SQL_EVENT_PREFIX}End",
        "errorMessage": error,
    }


def job(job_id, stage_ids, execution=None):
    properties = {} if execution is None else {"spark.sql.execution.id": str(execution)}
    event = {"Event": "SparkListenerJobStart", "Job ID": job_id}
    return {**event, "Stage IDs": stage_ids, "Properties": properties}


def make_task_end_event(stage_id, bytes_read):
    metrics = {"Input Metrics": {"Bytes Read": bytes_read}}
    return {
        "Event": "SparkListenerTaskEnd",
        "Stage ID": stage_id,
        "Task Metrics": metrics,
    }


def test_task_metrics_are_attributed_once_to_first_job_of_stage(spark):
    events_by_app = {
        "one": [
            *(start(0), start(0, 9000), start(1), start(2), end(7, 1)),
            *(
                job(1, [0, 1], execution=1),
                job(0, [0], execution=0),
                job(2, [2]),
                job(3, [2], 2),
            ),
            *(
                make_task_end_event(0, 5),
                make_task_end_event(0, 5),
                make_task_end_event(1, 7),
                make_task_end_event(2, 100),
            ),
            *(end(0, 1500, ""), end(0, 9999, "later"), end(1, 3000, "Boom")),
        ],
        "two": [
            start(0),
            job(0, [0], execution=0),
            make_task_end_event(0, 1),
            end(0, 1001),
        ],
    }
    lines = [
        (app, line_number, json.dumps(event))
        for app, events in events_by_app.items()
        for line_number, event in enumerate(events)
    ]
    # Simulate a truncated log line.
    truncated_line = ("one", 99, json.dumps(end(2, 5000))[:-5])
    lines_df = make_df(spark, schemas.EVENT_LINES, [*lines, *lines, truncated_line])
    history_df = event_log.build_query_history(lines_df)
    columns = (
        "execution_status",
        "error_message",
        "total_elapsed_time",
        "bytes_scanned",
    )
    assert collect_by_key(history_df, *columns) == {
        "one:0": ("SUCCESS", None, 500, 10),
        "one:1": ("FAIL", "Boom", 2000, 7),
        "one:2": (None, None, None, 0),
        "two:0": ("SUCCESS", None, 1, 1),
    }


def test_real_tagged_application_appears_in_health_mart(spark, tmp_path):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    command = [
        sys.executable,
        "-c",
        TAGGED_APP_SCRIPT,
        str(log_dir),
        str(tmp_path / "numbers"),
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)

    history_df = event_log.build_query_history(
        event_log.read_event_lines(spark, str(log_dir))
    )
    runs_df = staging.stage_query_history(history_df)
    assert collect_by_key(runs_df, "rows_produced", by="dbt_model_name") == {
        "numbers": 1000,
        "ratios": 0,
    }
    health_df = marts.health_scores(runs_df, datetime.now(UTC))
    assert collect_by_key(health_df, "health_score", by="dbt_model_name") == {
        "numbers": 100.0,
        "ratios": 0.0,
    }
