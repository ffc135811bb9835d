"""Tests for physical plan properties that affect cluster performance, and for scratch paths."""

import re
from types import SimpleNamespace

import numpy as np
import pytest
from tablewright.plans import inspection, monitoring, preparing, profiles, trial_data
from tablewright.storage import materialize, get_shared_path


def get_query_plan(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        preparing.prepare_scaled,
        preparing.stratified_split,
        trial_data.inject_nulls,
        inspection.format_report_cells,
        monitoring.predicted_vs_actual,
    ],
)
def test_fitted_values_are_applied_without_shuffle_or_python_udfs(
    spark, awkward_dir, capsys, job
):
    assert not re.search(
        r"\bExchange|Python", get_query_plan(job(spark, awkward_dir), capsys)
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (profiles.age_histogram, "age:double"),
        (trial_data.inject_lowercase, "row_id:bigint,employee_id:bigint,city:string"),
        (monitoring.roc_auc, "model_name:string,actual:int,score:double"),
    ],
)
def test_scan_prunes_unused_columns(spark, awkward_dir, capsys, job, columns):
    plan = get_query_plan(job(spark, awkward_dir), capsys)
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [columns]


def test_employee_rows_are_partially_deduplicated_before_shuffle(
    spark, awkward_dir, capsys
):
    plan = get_query_plan(
        monitoring.classifier_metrics_by_city(spark, awkward_dir), capsys, "simple"
    )
    assert re.search(
        r"Exchange hashpartitioning\(employee_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_distinct_scores_are_shuffled_only_twice(spark, awkward_dir, capsys):
    plan = get_query_plan(monitoring.roc_auc(spark, awkward_dir), capsys, "simple")
    window_subplan = plan[plan.rindex("Window ") :]
    assert window_subplan.count("Exchange") == 2


def test_filters_on_doubles_are_pushed_down(spark, awkward_dir, capsys):
    plan = get_query_plan(profiles.salary_outlier_rows(spark, awkward_dir), capsys)
    assert "PushedFilters: [Or(LessThan(monthly_salary" in plan
    plan = get_query_plan(monitoring.regression_metrics(spark, awkward_dir), capsys)
    assert "PushedFilters: [IsNotNull(actual)" in plan


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_path_raises_on_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_path(SimpleNamespace(conf={}, sparkContext=context))
