from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tablewright.plans.exports_sql import CSV_REJECTED_LINES, LOAD_EMPLOYEE_CSV
from tablewright.session import session_settings
from tablewright.sources.tables import FILES_PER_BATCH
from tablewright.storage import create_local_table
from tablewright.streaming import jobs, jobs_sql, tables
from tablewright.streaming.tables import AppendTable, UpsertTable
from tests import brute_force
from tests.datasets import EDGE_CASE_TABLES, EMPLOYEES, write_part, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    to_pandas_by_employee_id,
    to_sorted_rows,
)

SOURCES = {
    jobs.stream_load_csv: "employee_csv_lines",
    jobs.stream_deduplicate_feed: "employee_feed",
    jobs.stream_clean_feed: "employee_feed",
    jobs.stream_upsert_employees: "employee_feed",
    jobs.stream_daily_quality: "employee_feed",
    jobs.stream_running_statistics: "employee_feed",
    jobs.stream_daily_classifier_metrics: "attrition_scores",
}


def delete_last_commit(work_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = work_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in f"{last_batch_id}", f".{last_batch_id}.crc":
        (commits_dir / name).unlink(missing_ok=True)


def run_with_a_crash(spark, job, source, tmp_path):
    """Run the job on reversed rows split across three files, simulating a crash after the first."""
    data_dir = write_tables(tmp_path / "data", EDGE_CASE_TABLES | {source: []})
    work_dir = tmp_path / "work"
    rows = EDGE_CASE_TABLES[source][::-1]
    write_part(data_dir, source, rows[0::3], part=10)
    job(spark, data_dir, str(work_dir))
    delete_last_commit(work_dir)

    # State fitted or seeded on the first run must not be affected by later changes to these tables.
    new_employee = (555, *EMPLOYEES[3][1:])
    write_part(data_dir, "employee_records", [(1000, *new_employee)], part=10)
    write_part(data_dir, "employee_outcomes", [new_employee], part=10)
    write_part(data_dir, source, rows[1::3], part=11)
    write_part(data_dir, source, rows[2::3], part=12)
    with session_settings(spark, {FILES_PER_BATCH: "1"}):
        return job(spark, data_dir, str(work_dir))


def read_output_table(spark, tmp_path, name):
    return spark.read.parquet(str(tmp_path / "work" / name)).drop("batch_id")


@pytest.mark.parametrize("job", SOURCES)
def test_results_are_independent_of_batching_order_and_crashes(
    spark, awkward_dir, tmp_path, job
):
    result_df = run_with_a_crash(spark, job, SOURCES[job], tmp_path)
    assert_matches_sql(result_df, awkward_dir, getattr(jobs_sql, job.__name__.upper()))


def test_saved_model_scores_each_employee_exactly_once(spark, awkward_dir, tmp_path):
    expected = brute_force.compute_current_scores(awkward_dir)
    result_df = run_with_a_crash(
        spark, jobs.stream_score_attrition, "current_employees", tmp_path
    )
    actual = to_pandas_by_employee_id(result_df)
    assert list(actual.employee_id) == list(expected)
    assert np.allclose(actual.score, list(expected.values()), rtol=1e-8, atol=0)
    assert_rows(
        read_output_table(spark, tmp_path, "quarantine").select("employee_id"), [(103,)]
    )


def test_state_is_stored_on_disk_without_changing_session_config(
    spark, awkward_dir, tmp_path
):
    original_conf = spark.conf.getAll
    jobs.stream_deduplicate_feed(spark, awkward_dir, str(tmp_path))
    assert list(tmp_path.glob("checkpoint/state/**/*.changelog"))
    assert spark.conf.getAll == original_conf


def test_single_class_training_data_returns_no_scores(spark, barren_dir):
    assert jobs.stream_score_attrition(spark, barren_dir).isEmpty()


def test_retry_after_partial_write_adds_no_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_append = AppendTable.append

    def fail_on_quarantine(table, df, batch_id):
        if table.path.endswith("quarantine"):
            raise OSError("storage is away")
        original_append(table, df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "append", fail_on_quarantine)
        jobs.stream_load_csv(spark, awkward_dir, str(tmp_path / "work"))
    jobs.stream_load_csv(spark, awkward_dir, str(tmp_path / "work"))
    quarantine_df = read_output_table(spark, tmp_path, "quarantine").drop("line_text")
    assert_matches_sql(
        read_output_table(spark, tmp_path, "employees"), awkward_dir, LOAD_EMPLOYEE_CSV
    )
    assert_matches_sql(quarantine_df, awkward_dir, CSV_REJECTED_LINES)


def test_upsert_keeps_highest_version_across_snapshots_and_replays(spark, tmp_path):
    def make_df(*rows):
        return create_local_table(spark, rows, "key string, version long")

    table = UpsertTable(
        spark, str(tmp_path), make_df().schema, ["key"], ["version"], snapshot_every=2
    )
    table.seed(make_df(("a", None), ("kept", None)))
    batches = [
        make_df(("a", 5)),
        make_df(("a", 2), ("b", 1)),
        make_df(("a", 4), ("b", 3), ("b", 2)),
    ]
    for batch_id in 0, 1, 1, 2, 2:
        table.upsert(batches[batch_id], batch_id)
    table.seed(make_df(("too late", None)))
    assert_rows(table.read(), [("a", 5), ("b", 3), ("kept", None)])
    assert (tmp_path / "snapshots" / "batch_id=1").exists()


def test_small_upsert_does_not_shuffle_unchanged_rows(
    spark, like_a_cluster, tmp_path, capsys
):
    seed_df = spark.range(1000).selectExpr("id AS key", "0L AS version")
    table = UpsertTable(spark, str(tmp_path), seed_df.schema, ["key"], ["version"])
    table.seed(seed_df)
    table.upsert(
        create_local_table(spark, [(7, 1), (None, 1)], "key long, version long"), 0
    )
    assert_rows(
        table.read(), [(key, int(key in (7, None))) for key in [*range(1000), None]]
    )
    table.read().explain()
    plan = capsys.readouterr().out
    passthrough_plan = plan[: plan.index("Window")]
    merge_plan = plan[plan.index("Window") :]
    assert "LeftAnti" in passthrough_plan and "hashpartitioning" not in passthrough_plan
    assert merge_plan.index("hashpartitioning") < merge_plan.index("LeftSemi")


def test_employee_upsert_joins_without_shuffle_or_broadcast(spark, awkward_dir, capsys):
    original_conf = spark.conf.getAll
    jobs.stream_upsert_employees(spark, awkward_dir).explain()
    plan = capsys.readouterr().out
    join_plan = plan[: plan.index("Window")]
    assert "FullOuter" in join_plan and join_plan.count("Bucketed: true") == 2
    assert (
        "Exchange" not in join_plan
        and "Sort" not in join_plan
        and "Broadcast" not in plan
    )
    assert not spark.catalog.listTables() and spark.conf.getAll == original_conf


@pytest.mark.parametrize("hashed_changes", [0, tables.HASHED_CHANGES])
def test_bucketed_upsert_matches_unbucketed_for_nulls_duplicates_and_empty_batches(
    spark, tmp_path, monkeypatch, hashed_changes
):
    def make_df(*rows):
        return create_local_table(
            spark, rows, "site string, key long, day long, serial long"
        )

    def open_table(name, buckets):
        keys, version = ["site", "key"], ["day", "serial"]
        return UpsertTable(
            spark, str(tmp_path / name), make_df().schema, keys, version, 3, buckets
        )

    monkeypatch.setattr(tables, "HASHED_CHANGES", hashed_changes)
    seed_df = make_df(
        ("a", 1, None, None), ("a", None, 5, 1), (None, None, 1, 1), ("", 2, 9, None)
    )
    batches = [
        make_df(
            ("a", 1, None, 3), ("a", 1, None, 3), ("a", None, 4, 9), (None, None, 1, 2)
        ),
        make_df(
            ("a", 1, None, 2), ("", 2, 8, 7), ("new", 3, None, None), (None, 1, 0, 0)
        ),
        make_df(),
        make_df(
            ("a", 1, 0, None), ("", 2, 9, 0), ("a", None, 6, 0), ("new", 4, None, None)
        ),
    ]
    unbucketed = open_table("plain", None)
    bucketed = open_table("it's 100% split", 8)
    for batch_id, batch_df in enumerate(batches):
        for table in unbucketed, bucketed:
            table.seed(seed_df)
            table.upsert(batch_df, batch_id)
        assert_rows(bucketed.read(), to_sorted_rows(unbucketed.read()))


@pytest.mark.parametrize("buckets", [(None, 8, 8), (3, 8, 8), (8, 3, 8), (8, 8, None)])
def test_table_can_be_reopened_with_different_bucket_count(spark, tmp_path, buckets):
    def make_df(start, version):
        return spark.range(start, start + 50).selectExpr(
            "id AS key", f"{version}L AS version"
        )

    def open_table(num_buckets):
        schema = make_df(0, 0).schema
        return UpsertTable(
            spark, str(tmp_path), schema, ["key"], ["version"], buckets=num_buckets
        )

    open_table(buckets[0]).seed(make_df(0, 0))
    open_table(buckets[1]).upsert(make_df(25, 1), 0)
    assert_rows(
        open_table(buckets[2]).read(), [(key, int(key >= 25)) for key in range(75)]
    )


def test_cleanup_retains_latest_snapshot_and_snapshots_from_earlier_runs(
    spark, tmp_path
):
    def make_df(version):
        return create_local_table(
            spark, [(version % 3, version)], "key long, version long"
        )

    def open_table():
        return UpsertTable(
            spark, str(tmp_path), make_df(0).schema, ["key"], ["version"], 8
        )

    open_table().seed(make_df(-1))
    table = open_table()
    for batch_id in range(50):
        table.upsert(make_df(batch_id), batch_id)
    assert_rows(open_table().read(), [(0, 48), (1, 49), (2, 47)])
    retained = sorted(
        f"{path.parent.name} {path.name[9:]}" for path in tmp_path.glob("*/*")
    )
    assert retained == ["changes 48", "changes 49", "snapshots -1", "snapshots 47"]
