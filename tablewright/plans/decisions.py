"""End-to-end jobs that train models from raw tables and produce actionable reports.

Each job saves its model and ``Preparation`` under "saved"; :func:`load_artifacts` reloads them.
"""

from dataclasses import replace
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, desc, lit, when
from pyspark.sql.types import StructType

from tablewright.functions.numeric import double
from tablewright.models.linear import LinearRegressor, LogisticClassifier
from tablewright.models.saving import Model, load_model, save_model
from tablewright.operators.ordering import with_rank, with_row_number
from tablewright.operators.quantiles import summarize
from tablewright.plans.employees import (
    ATTRITION_INPUTS,
    LEFT,
    SALARY,
    STAYED,
    load_labelled_employees,
    load_scorable_employees,
)
from tablewright.plans.experiments import CLASSIFIERS, compare_attrition_models
from tablewright.plans.tasks import (
    TrainingSet,
    attrition_task,
    build_salary_training_set,
)
from tablewright.preparation.recipe import Preparation
from tablewright.preparation.steps import MinMaxScalerModel
from tablewright.session import run_in_parallel
from tablewright.sources.outputs import OutputFolder
from tablewright.storage import create_local_table, materialize, scoped

FOLDS = 5
LOSS_WEIGHTS = (0.01, 0.1, 1.0, 10.0)

_RISK_LIST = (
    "employee_id long, model_name string, score double, predicted int, risk_rank long"
)
_REVIEW = """
    employee_id long, monthly_salary double, expected_salary double,
    band_low double, band_high double, pay_status string
"""
_FOLD_RESULTS = """
    candidate_no int, fold_no int, c_value double, train_rows long, test_rows long,
    log_loss double, mean_log_loss double, is_best boolean
"""


@scoped
def attrition_risk_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank current employees by attrition risk using the best of four classifiers.

    The best model from "comparison" is refitted on all labelled employees. Results are written to
    "risk_list", and employees with an unseen gender value to "quarantine". The result is empty
    unless the labelled data contains both attrition classes.
    """
    output = OutputFolder.for_job(spark, "attrition_risk_list", data_dir, output_dir)
    labelled_df = load_labelled_employees(spark, data_dir)
    training = TrainingSet.of(labelled_df, ATTRITION_INPUTS, attrition_task)
    current_df = load_scorable_employees(spark, data_dir, training.preparation, output)
    if not _count_minority_class(labelled_df):
        return output.write_table(
            "risk_list", create_local_table(spark, [], _RISK_LIST)
        )

    unscaled_preparation = replace(training.preparation, ranges=MinMaxScalerModel())
    comparison = compare_attrition_models(
        labelled_df, unscaled_preparation, output.subfolder("comparison")
    )
    _, best = comparison.standings()
    _save_artifacts(
        training.preparation,
        CLASSIFIERS[best.model_name].fit(training.examples),
        output,
    )
    preparation, model = load_artifacts(output)
    examples = training.task.unlabelled(
        preparation.without("attrition").for_models(current_df)
    )
    scores_df = materialize(
        model.transform(examples).select("id", "score", "predicted")
    )
    ranked_df = with_row_number(scores_df, [desc("score"), "id"], "risk_rank")
    id_cols = col("id").alias("employee_id"), lit(best.model_name).alias("model_name")
    return output.write_table(
        "risk_list", ranked_df.select(*id_cols, "score", "predicted", "risk_rank")
    )


@scoped
def cross_validate_attrition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune logistic regression regularization by log-loss with stratified 5-fold cross-validation.

    Preprocessing is refitted within each fold. The best candidate is refitted on all labelled
    employees and saved. The result is empty if either class has fewer than five employees.
    """
    output = OutputFolder.for_job(
        spark, "cross_validate_attrition", data_dir, output_dir
    )
    labelled_df = load_labelled_employees(spark, data_dir)
    if _count_minority_class(labelled_df) < FOLDS:
        return create_local_table(spark, [], _FOLD_RESULTS)
    flagged_df = labelled_df.withColumn("left", col("attrition") == LEFT)
    ranked_df = with_rank(flagged_df, ["employee_id"], "fold_no", group="left")
    folds_df = materialize(
        ranked_df.withColumn("fold_no", (col("fold_no") - 1) % FOLDS + 1)
    )
    fold_results = run_in_parallel(
        spark,
        *(partial(_evaluate_fold, folds_df, fold_no) for fold_no in range(1, FOLDS + 1))
    )

    fold_losses = [losses for _, test_rows, losses in fold_results if test_rows]
    mean_losses = [fmean(losses) for losses in zip(*fold_losses)] or [None] * len(
        LOSS_WEIGHTS
    )
    best_index = mean_losses.index(min(mean_losses)) if fold_losses else 0
    training = TrainingSet.of(labelled_df, ATTRITION_INPUTS, attrition_task)
    best_estimator = LogisticClassifier(LOSS_WEIGHTS[best_index])
    _save_artifacts(training.preparation, best_estimator.fit(training.examples), output)
    rows = [
        (
            index + 1,
            fold_no,
            c_value,
            *sizes,
            losses[index],
            mean_losses[index],
            index == best_index,
        )
        for index, c_value in enumerate(LOSS_WEIGHTS)
        for fold_no, (*sizes, losses) in enumerate(fold_results, start=1)
    ]
    return create_local_table(spark, rows, _FOLD_RESULTS)


@scoped
def salary_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag current employees whose salary is unusually far from a linear model's prediction.

    The band around each prediction comes from the IQR fences of the residuals. Results are written
    to "review", and employees with an unseen gender value to "quarantine". The result is empty
    unless the labelled data includes a non-null salary and an employee who stayed.
    """
    output = OutputFolder.for_job(spark, "salary_review", data_dir, output_dir)
    training = build_salary_training_set(spark, data_dir)
    fitted_preparation = training.preparation
    current_df = load_scorable_employees(spark, data_dir, fitted_preparation, output)
    stayed_code = fitted_preparation.labels.learned["attrition"].code_of(STAYED)
    if stayed_code is None or not fitted_preparation.after_filling[SALARY].present:
        return output.write_table("review", create_local_table(spark, [], _REVIEW))

    _save_artifacts(
        fitted_preparation, LinearRegressor().fit(training.examples), output
    )
    preparation, model = load_artifacts(output)
    scoring_df = current_df.withColumn("attrition", lit(STAYED))
    examples = training.task.labelled(
        preparation.without(SALARY).for_models(scoring_df)
    )
    predictions_df = materialize(model.transform(examples).drop("features"))
    actual = col("label")
    predicted = col("predicted")
    residual_summary = summarize(
        predictions_df.select((actual - predicted).alias("gap")), ["gap"]
    )["gap"]
    low, high = (predicted + double(fence) for fence in residual_summary.fences())
    status = (
        when(actual.isNull(), "missing")
        .when(actual < low, "low")
        .when(actual > high, "high")
    )
    review_df = predictions_df.select(
        "id", actual, predicted, low, high, status.otherwise("within")
    )
    return output.write_table(
        "review", review_df.toDF(*StructType.fromDDL(_REVIEW).names)
    )


def load_artifacts(output: OutputFolder) -> tuple[Preparation, Model]:
    """Load the fitted ``Preparation`` and model from a job's output folder."""
    artifact_folder = output.subfolder("saved")
    return Preparation.load(artifact_folder), load_model(artifact_folder)


def _save_artifacts(
    preparation: Preparation, model: Model, output: OutputFolder
) -> None:
    preparation.save(output.subfolder("saved"))
    save_model(model, output.subfolder("saved"))


def _count_minority_class(labelled_df: DataFrame) -> int:
    has_left = col("attrition") == LEFT
    return min(labelled_df.agg(count_if(has_left), count_if(~has_left)).first())


@scoped
def _evaluate_fold(
    dealt: DataFrame, fold_no: int
) -> tuple[int, int, list[float | None]]:
    """Hold out one fold and return the train and test row counts and each candidate's log-loss."""
    is_holdout = col("fold_no") == fold_no
    train_df = dealt.filter(~is_holdout).drop("fold_no", "left")
    training = TrainingSet.of(train_df, ATTRITION_INPUTS, attrition_task)
    scoring_preparation = training.preparation.without("attrition")
    holdout_df, _ = scoring_preparation.labels.split_off_unknown(
        dealt.filter(is_holdout)
    )
    test_df = training.task.layout.examples(
        scoring_preparation.for_models(holdout_df), "employee_id", col("left")
    )

    model, losses = None, []
    for c_value in LOSS_WEIGHTS:
        model = LogisticClassifier(c_value).fit(training.examples, start=model)
        losses.append(avg(model.log_loss(test_df)))
    test_rows, *mean_losses = test_df.agg(count("*"), *losses).first()
    return training.preparation.after_filling[SALARY].rows, test_rows, mean_losses
