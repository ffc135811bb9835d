"""Confusion counts and classification metrics for any grouping of scored rows.

Input rows have an ``actual`` label (1 is the positive class) and a ``score``. Rows missing either
value are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from tablewright.functions.numeric import percentage
from tablewright.operators.rows import drop_missing

DECISION_THRESHOLD = 0.5

# The (actual, predicted) classes of each cell of the confusion matrix.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
METRIC_COLUMNS = ("accuracy_pct", "precision_pct", "recall_pct", "f1_pct")


def predicted_class(score: Column) -> Column:
    """Return 1 if the score exceeds the threshold, 0 if it does not, and null if it is null."""
    return (score > DECISION_THRESHOLD).cast("int")


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    return drop_missing(scores_df, "actual", "score")


def is_positive() -> Column:
    return col("actual") == 1


def confusion_counts(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group."""
    actual = is_positive().cast("int")
    predicted = predicted_class(col("score"))
    count_exprs = (
        count_if((actual == actual_label) & (predicted == predicted_label)).alias(name)
        for name, (actual_label, predicted_label) in CONFUSION_CELLS.items()
    )
    return filter_valid_scores(scores_df).groupBy(*group_cols).agg(*count_exprs)


def aggregate_confusion_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Roll up confusion counts to a coarser grouping."""
    return counts_df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in CONFUSION_CELLS)
    )


def confusion_matrix(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot counts into four rows per group: ``actual_class, predicted_class, row_count``."""
    cells = [
        struct(
            lit(actual_label).alias("actual_class"),
            lit(predicted_label).alias("predicted_class"),
            col(name).alias("row_count"),
        )
        for name, (actual_label, predicted_label) in CONFUSION_CELLS.items()
    ]
    return counts_df.select(*group_cols, inline(array(cells)))


def row_count() -> Column:
    return col("tn") + col("fp") + col("fn") + col("tp")


def with_classification_metrics(counts_df: DataFrame) -> DataFrame:
    """Add accuracy and positive-class precision, recall and F1, all as percentages."""
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    return counts_df.withColumns(
        {
            "accuracy_pct": percentage(tp + tn, row_count()),
            "precision_pct": percentage(tp, tp + fp),
            "recall_pct": percentage(tp, tp + fn),
            "f1_pct": percentage(2 * tp, 2 * tp + fp + fn),
        }
    )
