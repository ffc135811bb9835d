"""Jobs that evaluate deployed models from their prediction logs and measure feature drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.evaluation import classification, regression, roc
from tablewright.evaluation.comparison import best_model
from tablewright.evaluation.drift import compute_drift
from tablewright.functions.text import normalize_text
from tablewright.operators.joins import join_large
from tablewright.operators.rows import union_all
from tablewright.plans.employees import CLEANING, NUMBERS, load_first_records
from tablewright.preparation.estimators import LabelEncoder
from tablewright.sources.tables import read_table
from tablewright.storage import scoped

BY_MODEL = ["model_name"]


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged classifier's 2x2 confusion matrix, including zero-count cells."""
    counts = classification.confusion_counts(_read_scores(spark, data_dir), BY_MODEL)
    return classification.confusion_matrix(counts, BY_MODEL)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each logged classifier."""
    counts = classification.confusion_counts(_read_scores(spark, data_dir), BY_MODEL)
    metrics = classification.with_classification_metrics(
        counts.withColumn("row_count", classification.row_count())
    )
    return metrics.drop(*classification.CONFUSION_CELLS)


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged classifier's exact ROC curve, dropping redundant intermediate points."""
    return roc.roc_curve(_read_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each logged classifier."""
    return roc.roc_auc(_read_scores(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each ROC AUC to within 0.002 in a single pass that shuffles only sketches."""
    return roc.approx_roc_auc(_read_scores(spark, data_dir))


def decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged classifier's F1-maximizing threshold and its F1 at the default of 0.5."""
    thresholds = roc.best_thresholds(_read_scores(spark, data_dir))
    metric_columns = "precision_pct", "recall_pct", "f1_pct", "default_f1_pct"
    return thresholds.select(
        "model_name", "threshold", *classification.CONFUSION_CELLS, *metric_columns
    )


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged score to a class, and decode actual and predicted classes to labels."""
    encoder = LabelEncoder(["attrition"]).fit(
        read_table(spark, data_dir, "employee_outcomes")
    )
    decode = encoder.learned["attrition"].decode
    return (
        read_table(spark, data_dir, "attrition_scores")
        .withColumn("predicted", classification.predicted_class(col("score")))
        .transform(decode, col("actual"), "actual_label")
        .transform(decode, col("predicted"), "predicted_label")
        .select(
            "score_id", "model_name", "predicted", "actual_label", "predicted_label"
        )
    )


def classifier_metrics_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per classifier and city. Unmatched employees are grouped under null."""
    # Pre-aggregate to one row per employee and model so that no employee can skew the join.
    counts = classification.confusion_counts(
        _read_scores(spark, data_dir), ["employee_id", *BY_MODEL]
    )
    cities = load_first_records(spark, data_dir).select("employee_id", "city")
    group_keys = ["model_name", "city"]
    raw_city_counts = classification.aggregate_confusion_counts(
        counts.join(cities, "employee_id", "left"), group_keys
    )
    normalized = raw_city_counts.withColumn("city", normalize_text(col("city")))
    return classification.with_classification_metrics(
        classification.aggregate_confusion_counts(normalized, group_keys)
    )


@scoped
def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between labelled and current employees."""
    labelled, current = (
        read_table(spark, data_dir, name).distinct()
        for name in ("employee_outcomes", "current_employees")
    )
    return compute_drift(
        labelled,
        current,
        NUMBERS,
        ("gender", "department", "city"),
        CLEANING.normalized,
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MSE, RMSE and R-squared for each logged salary model."""
    return regression.error_metrics(_read_estimates(spark, data_dir), BY_MODEL)


def regression_errors_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors per salary model and department, grouping missing departments under null."""
    estimates = regression.usable_estimates(_read_estimates(spark, data_dir))
    departments = load_first_records(spark, data_dir).select(
        "employee_id", "department"
    )
    joined = join_large(estimates, departments, "employee_id", spread_by="estimate_id")
    return regression.error_metrics(joined, ["model_name", "department"])


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted salary pairs, with each model's axis range for plotting."""
    pairs = regression.with_axis_range(
        _read_estimates(spark, data_dir), "model_name", "estimate_id"
    )
    return pairs.select(
        "estimate_id", "model_name", "actual", "predicted", "axis_min", "axis_max"
    )


def best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged classifier with the best F1 and salary model with the best R-squared."""
    catalog = read_table(spark, data_dir, "model_catalog")

    def select_best(task: str, metrics: DataFrame, metric_column: str) -> DataFrame:
        best = best_model(metrics.join(catalog, "model_name", "left"), metric_column)
        return best.select(
            lit(task).alias("task"),
            "model_name",
            col(metric_column).alias("metric_value"),
        )

    return union_all(
        [
            select_best(
                "classification", classification_metrics(spark, data_dir), "f1_pct"
            ),
            select_best("regression", regression_metrics(spark, data_dir), "r2"),
        ]
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    is_not_null = col("actual").isNotNull() & col("score").isNotNull()
    return read_table(spark, data_dir, "attrition_scores", is_not_null)


def _read_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    is_not_null = col("actual").isNotNull() & col("predicted").isNotNull()
    return read_table(spark, data_dir, "salary_estimates", is_not_null)
