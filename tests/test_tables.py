"""Tests for versioned tables, the raw zone and the shared checkpoint folder."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from tallyhall.session import shared_folder, run_concurrently
from tallyhall.sources.arrivals import filter_by_files, list_file_fingerprints
from tallyhall.sources.folders import Folder, numbered_file_name
from tallyhall.sources.inputs import read_input
from tallyhall.sources.raw_zone import Delivery, RawTable
from tallyhall.sources.tables import Table, id_range_partition
from tests.support import (
    assert_same_rows,
    final_plan,
    make_df,
    stopping_at,
    write_source,
)

SCHEMA = "id int, shelf string, value string"
ROWS = [(1, "a", "one"), (2, "b:+/%", "two"), (3, None, "three"), (None, "007", "none")]


@pytest.fixture
def table(spark, target):
    table = Table(spark, target, col("shelf"))
    table.replace(make_df(spark, ROWS, SCHEMA))
    return table


def test_partition_values_preserve_arbitrary_strings(table):
    assert table.partitions() == {"a", "b:+/%", "", "007"}
    assert_same_rows(table.read(["b:+/%", ""]), ROWS[1:3])


def test_partitions_with_path_unsafe_values_can_be_read_and_replaced(spark, target):
    rows = [
        (row_id, value, "")
        for row_id, value in enumerate(["blå", "blø", "x" * 300, ":" * 80, "a},b", " "])
    ]
    table = Table(spark, target, col("shelf"))
    table.replace(make_df(spark, rows, SCHEMA))
    for row in rows:
        assert_same_rows(table.read([row[1]]), [row])
    table.replace_partitions(make_df(spark, [], SCHEMA), ["blå"])
    assert_same_rows(table.read(), rows[1:])


def test_compaction_preserves_rows_and_does_not_affect_incremental_reads(spark, table):
    new_rows = [(row_id, "a", "more") for row_id in (6, 7, 8)]
    for row in new_rows:
        table.append(make_df(spark, [row], SCHEMA))
        table.compact(min_folders=3)
    assert [
        part.version for part in table.manifest().parts if part.partition == "a"
    ] == [3, 5]
    assert_same_rows(table.read(), ROWS + new_rows)
    assert_same_rows(table.read(after_version=3), new_rows[2:])


def test_interrupted_write_preserves_previous_version(spark, table):
    with stopping_at("versions"):
        table.replace(make_df(spark, ROWS[:1], SCHEMA))
    assert_same_rows(table.read(), ROWS)
    assert len(table.superseded_folders()) == 1


def test_check_receives_staged_table_and_changed_partitions_before_commit(
    spark, table, target
):
    new_rows, row_counts = [(5, "a", "new")], []

    def record_row_counts(staged_df, changed_df):
        row_counts.extend(df.count() for df in (staged_df, changed_df, table.read()))

    Table(spark, target, col("shelf"), check=record_row_counts).append(
        make_df(spark, new_rows, SCHEMA)
    )
    assert row_counts == [5, 2, 4]
    assert_same_rows(table.read(), ROWS + new_rows)


def test_reader_keeps_snapshot_when_new_version_is_published(spark, table):
    snapshot_df = table.read()
    table.replace(make_df(spark, [], SCHEMA))
    assert_same_rows(snapshot_df, ROWS)
    assert table.read().columns == snapshot_df.columns and table.read().isEmpty()


def test_upsert_rewrites_only_affected_partitions(spark, table):
    changes = [(None, "007", "changed"), (5, "a", "new")]
    table.upsert(make_df(spark, changes, SCHEMA), ["id"])
    assert_same_rows(table.read(), ROWS[:3] + changes)
    assert_same_rows(table.read(after_version=1), ROWS[:1] + changes)


def test_append_unseen_publishes_no_version_for_existing_rows(spark, table):
    table.append_unseen(make_df(spark, ROWS, SCHEMA), ["id"])
    assert table.manifest().version == 1


def test_reading_unpublished_table_raises(spark, target):
    with pytest.raises(FileNotFoundError):
        Table(spark, target).read()


def test_control_files_cannot_be_overwritten(spark, target):
    folder = Folder(spark, target)
    folder.add_json("marker.json", 1)
    with pytest.raises(FileExistsError):
        folder.add_json("marker.json", 2)
    assert folder.read_json("marker.json") == 1


def test_last_number_finds_latest_version_for_any_file_count(spark, target):
    folder = Folder(spark, target)
    for version in range(20):
        assert folder.last_number("versions") == version
        folder.add_json(numbered_file_name("versions", version + 1), {})


def test_outlier_old_id_does_not_widen_scan_range_for_new_ids(spark, target):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    table = Table(session, target, id_range_partition("id"))
    new_id = 2**30 + 5
    table.replace(make_df(session, zip([5, 2**25, 2**31 + 5, new_id]), "id bigint"))
    matched_df = table.rows_sharing(
        make_df(session, zip([5, new_id]), "id bigint"), ["id"]
    )
    assert len(table.partitions()) == 4 and len(matched_df.inputFiles()) == 2
    assert f"GreaterThanOrEqual(id,{new_id})" in final_plan(matched_df)
    assert_same_rows(matched_df, zip([5, new_id]))


def test_filter_by_files_does_not_open_unselected_files(spark, tmp_path):
    source = write_source(tmp_path, unit_cost_centres=[{"link_id": 1}])
    fingerprints = [
        fp
        for (fp,) in list_file_fingerprints(
            spark, f"{source}/unit_cost_centres.parquet"
        ).collect()
    ]
    # Add a deliberately corrupt file that would fail the read if opened.
    (tmp_path / "unit_cost_centres.parquet/broken.parquet").write_text("not Parquet")
    assert [
        row.link_id
        for row in filter_by_files(
            read_input(spark, source, "unit_cost_centres"), fingerprints
        ).collect()
    ] == [1]


def test_raw_load_overwrites_only_same_run_and_latest_uses_landing_time(spark, target):
    raw_table = RawTable(spark, target, "feed")
    schema = "id int, run_id string, landed_at timestamp_ntz"
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 2, 0, 0, 0, 5)
    raw_table.load(
        make_df(spark, [(1, "a", late), (2, "z", early), (3, "z", early)], schema)
    )
    assert raw_table.load(make_df(spark, [(4, "z", early)], schema)) == [
        Delivery(early, "z", 1)
    ]
    assert_same_rows(raw_table.read().select("id"), [(1,), (4,)])
    assert_same_rows(raw_table.latest(), [(1, "a", late)])


def test_empty_delivery_becomes_latest_run(spark, target):
    raw_table = RawTable(spark, target, "feed")
    raw_table.load_as(spark.range(3), "full", datetime(2024, 1, 1))
    assert raw_table.load_as(spark.range(0), "empty", datetime(2024, 1, 2)).n_rows == 0
    assert raw_table.latest().isEmpty()


def test_load_as_rejects_source_column_colliding_with_ingestion_metadata(spark, target):
    with pytest.raises(ValueError, match="run_id"):
        RawTable(spark, target, "feed").load_as(
            spark.range(1).toDF("RUN_ID"), "night", datetime(2024, 1, 1)
        )


def mock_spark_session(master: str, conf: dict) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_shared_folder_requires_checkpoint_dir_outside_local_mode():
    assert (
        shared_folder(
            mock_spark_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(shared_folder(mock_spark_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark_session("yarn", {}))


def test_one_failing_action_does_not_stop_the_others(spark):
    completed = []
    with pytest.raises(ExceptionGroup, match="broken"):
        run_concurrently(
            spark, {"broken": lambda: 1 / 0, "sound": lambda: completed.append(True)}
        )
    assert completed
