from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from runlens import schemas, session
from runlens.sources import catalog
from runlens.sources.journal import MetadataLog
from runlens.sources.tables import HashPartitioning, TimePartitioning, Table
from tests.builders import make_df, collect_by_key, listed

SCHEMA = schemas.build_schema(
    id=schemas.TEXT, at=schemas.TIME, x=schemas.LONG, y=schemas.LONG
)
MONDAY, TUESDAY, WEDNESDAY, FRIDAY = (
    datetime(2024, 3, day, 12) for day in (4, 5, 6, 8)
)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(
        spark, str(tmp_path / "table"), SCHEMA, TimePartitioning("at"), key=("id",)
    )
    table.overwrite(rows(("a", MONDAY, 1), ("b", TUESDAY, 2), ("c", TUESDAY, 3)))
    return table


def list_data_files(table, partition="*"):
    return set(Path(table.path).glob(f"day={partition}/*.parquet"))


def test_missing_table_reads_as_empty(spark, tmp_path):
    empty_df = Table(
        spark, str(tmp_path / "none"), SCHEMA, TimePartitioning("at")
    ).read()
    assert (empty_df.schema, empty_df.count()) == (SCHEMA, 0)


def test_overwrite_removes_existing_partitions(table, rows):
    table.overwrite(rows(("z", WEDNESDAY, 9)))
    assert collect_by_key(table.read(), "x", by="id") == {"z": 9}


def test_append_fills_defaults_for_omitted_columns_only(table, rows):
    table.append(rows(("d", MONDAY, 4)).drop("y"), defaults={"x": lit(0), "y": lit(7)})
    assert collect_by_key(table.read(), "x", "y", by="id")["d"] == (4, 7)


def test_append_ignores_uncommitted_files_from_killed_application(table, rows):
    batch = rows(("d", MONDAY, 4))
    batch.write.parquet(
        f"{table.path}/_temporary/0/task_20240304_0001_m_000000/day=2024-03-04"
    )
    table.append_missing(batch, ["id"], table.read())
    assert listed(table.read(), "id") == [("a",), ("b",), ("c",), ("d",)]


def test_upsert_preserves_existing_data_files(table, rows):
    files_before = list_data_files(table)
    table.upsert(rows(("a", MONDAY, 1), ("b", TUESDAY, None, 2), ("d", WEDNESDAY, 4)))
    expected = {"a": (1, None), "b": (None, 2), "c": (3, None), "d": (4, None)}
    assert collect_by_key(table.read(), "x", "y", by="id") == expected
    assert list_data_files(table) > files_before


def test_upsert_of_unchanged_and_new_rows_only_appends(table, rows):
    files_before = list_data_files(table)
    table.upsert(rows(("b", TUESDAY, 2), ("d", TUESDAY, 4)))
    assert list_data_files(table) > files_before
    assert collect_by_key(table.read(), "x", by="id") == {
        "a": 1,
        "b": 2,
        "c": 3,
        "d": 4,
    }


def test_upsert_moves_rows_even_if_old_partition_becomes_empty(table, rows):
    for _ in range(2):
        table.upsert(rows(("a", WEDNESDAY, 1), ("b", WEDNESDAY, 2)))
        assert collect_by_key(table.read(), "at", by="id") == {
            "a": WEDNESDAY,
            "b": WEDNESDAY,
            "c": TUESDAY,
        }


@pytest.mark.parametrize("write", [Table.overwrite, Table.replace_partitions])
def test_failed_write_leaves_table_unchanged(table, write):
    rows_before = listed(table.read())
    failing_df = table.read().withColumn(
        "x", when(col("id") == "c", raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        write(table, failing_df)
    assert listed(table.read()) == rows_before


def test_update_where_modifies_only_matching_rows(table):
    unaffected_files = list_data_files(table, "2024-03-04")
    table.update_where(col("x") == 2, {"x": lit(20), "y": col("x")})
    assert collect_by_key(table.read(), "x", "y", by="id") == {
        "a": (1, None),
        "b": (20, 2),
        "c": (3, None),
    }
    assert list_data_files(table, "2024-03-04") == unaffected_files
    with pytest.raises(ValueError, match="decides the partition"):
        table.update_where(lit(True), {"at": col("at")})


def test_replace_rows_matches_null_keys(spark, tmp_path, rows):
    table = Table(
        spark, str(tmp_path / "hashed"), SCHEMA, HashPartitioning("id", 4), key=("id",)
    )
    table.overwrite(rows((None, MONDAY, 1), ("a", MONDAY, 2), ("b", MONDAY, 3)))
    table.replace_rows(rows((None,), ("a",)).select("id"), rows((None, MONDAY, 9)))
    assert collect_by_key(table.read(), "x", by="id") == {None: 9, "b": 3}


@pytest.mark.parametrize("grain", ["day", "week", "month"])
def test_read_since_prunes_earlier_partitions(spark, tmp_path, rows, grain):
    table = Table(spark, str(tmp_path / grain), SCHEMA, TimePartitioning("at", grain))
    table.overwrite(rows(("old", datetime(2023, 6, 1)), ("a", MONDAY), ("b", TUESDAY)))
    recent_df = table.read_since(TUESDAY)
    assert listed(recent_df, "id") == [("b",)]
    assert not any("=2023" in path for path in recent_df.inputFiles())


def test_overwrite_rejects_mismatched_partitioning(spark, table, rows):
    monthly_table = Table(spark, table.path, SCHEMA, TimePartitioning("at", "month"))
    with pytest.raises(ValueError, match="declared with month"):
        monthly_table.overwrite(rows())
    assert table.read().count() == 3


def test_revisions_accumulate_and_compaction_preserves_rows(table, rows):
    table.append(rows(("d", WEDNESDAY, 4)))
    files_before = list_data_files(table)
    unaffected_files = list_data_files(table, "2024-03-06")
    table.replace_rows(rows(("a",), ("b",)), rows(("b", TUESDAY, 20)))
    table.replace_rows(rows(("c",)), rows(("c", FRIDAY, 30)))
    assert list_data_files(table) == files_before
    for _ in range(2):
        assert collect_by_key(table.read(), "x", by="id") == {"b": 20, "c": 30, "d": 4}
        assert listed(table.read_since(WEDNESDAY), "id") == [("c",), ("d",)]
        table.compact()
    assert list_data_files(table) & files_before == unaffected_files
    assert not any("/_revisions/" in path for path in table.read().inputFiles())


def test_deleted_key_can_be_reinserted_by_upsert_or_overwrite(table, rows):
    table.replace_rows(rows(("a",), ("b",)), rows())
    table.upsert(rows(("a", MONDAY, 5)))
    assert collect_by_key(table.read(), "x", by="id") == {"a": 5, "c": 3}
    table.overwrite(rows(("b", MONDAY, 6)))
    assert collect_by_key(table.read(), "x", by="id") == {"b": 6}


def test_skewed_partition_is_written_in_parallel_without_duplicates(
    spark, table, many_partitions
):
    duplicates_df = spark.range(600).selectExpr(
        "string(id % 200) AS id",
        f"TIMESTAMP_NTZ '{MONDAY}' AS at",
        "1L AS x",
        "2L AS y",
    )
    replace(table, drops_copies=True).overwrite(duplicates_df)
    assert table.read().count() == 200
    assert len(list_data_files(table, "2024-03-04")) > 1


def test_metadata_log_keeps_latest_value_per_key(spark, tmp_path):
    metadata_log = MetadataLog(spark, str(tmp_path / "journal"))
    assert metadata_log.read() == {}
    metadata_log.update(name=None)
    for count in range(10):
        metadata_log.update(count=count)
        assert metadata_log.read() == {"name": None, "count": count}


def test_sources_are_read_from_paths_and_catalog_tables(spark, tmp_path):
    refs = make_df(
        spark, "extra int, parent_name string, model_name string", [(1, "a", "b")]
    )
    refs.createOrReplaceTempView("refs")
    refs.write.parquet(str(tmp_path / "truck.parquet"))
    sources = catalog.sources_in(str(tmp_path)) | {"model_refs": "table:refs"}
    assert listed(catalog.read_source(spark, sources, "model_refs")) == [("b", "a")]
    assert catalog.read_source(spark, sources, "truck").columns == refs.columns
    with pytest.raises(KeyError, match="Unknown source"):
        catalog.read_source(spark, sources, "lorry")


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = session.cut_lineage(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before
    assert checkpointed_df.count() == 3
    assert Path(session.new_work_dir(spark, "x")).parent == checkpoint_dir


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
