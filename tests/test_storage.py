from pathlib import Path

import pytest

from tablewright import storage
from tablewright.session import run_in_parallel
from tablewright.sources.outputs import OutputFolder
from tablewright.storage import collect_if_small, materialize, scoped, get_shared_path


def scratch_tables(spark) -> set[Path]:
    return set(Path(get_shared_path(spark, "scratch")).glob("*/table"))


def test_scope_retains_only_scratch_tables_read_by_result(spark):
    @scoped
    def job():
        first_df, _ = run_in_parallel(spark, *[lambda: materialize(spark.range(3))] * 2)
        return materialize(first_df.filter("id > 0"))

    before = scratch_tables(spark)
    assert job().count() == 2 and len(scratch_tables(spark) - before) == 1
    assert (
        scoped(lambda: job().count())() == 2
        and len(scratch_tables(spark) - before) == 1
    )


def test_scope_cleans_up_scratch_tables_on_failure(spark):
    before = scratch_tables(spark)
    with pytest.raises(ZeroDivisionError):
        scoped(lambda: 1 / materialize(spark.range(0)).count())()
    assert scratch_tables(spark) == before


def test_new_session_overwrites_default_output(spark):
    for num_rows, session in enumerate([spark, spark.newSession()], start=1):
        OutputFolder.for_job(session, "job", "data", None).write_table(
            "t", session.range(num_rows)
        )
    assert OutputFolder.for_job(spark, "job", "data", None).read_table("t").count() == 2


def test_collect_if_small_returns_none_for_oversized_rows(spark):
    assert collect_if_small(spark.range(2).selectExpr("repeat('x', 9)")).count() == 2
    oversized_df = spark.range(2).selectExpr(f"repeat('x', {storage.SMALL_ROW_BYTES})")
    assert collect_if_small(oversized_df) is None
