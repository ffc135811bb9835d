"""Feature drift detection between a model's training data and its current input."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    max_by,
    try_divide,
    when,
)

from tablewright.functions.columns import quote_identifiers, named
from tablewright.operators.ordering import range_bucket_id
from tablewright.operators.profiling import aggregate_columns
from tablewright.operators.rows import select_columns, union_all
from tablewright.preparation.steps import TextNormalizer
from tablewright.storage import broadcast_if_small, materialize


def compute_drift(
    labelled_df: DataFrame,
    current_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    normalize_cols: Collection[str] = (),
) -> DataFrame:
    """Return non-null and null counts, ``unseen_count`` and exact ``distance`` per ``feature``.

    A current value is unseen if it is outside the labelled range (numeric) or absent from the
    labelled data (categorical). The distance is the Kolmogorov-Smirnov statistic for numeric
    features and the total variation distance for categorical ones. It ranges from 0 (identical
    distributions) to 1, and is null if either dataset has no values for the feature.
    """
    features = [*numeric_cols, *categorical_cols]
    is_current = col("_is_current")
    tagged_labelled_df, tagged_current_df = (
        select_columns(df, features).withColumn("_is_current", lit(current_flag))
        for df, current_flag in ((labelled_df, False), (current_df, True))
    )
    combined_df = materialize(
        TextNormalizer(normalize_cols).transform(
            tagged_labelled_df.union(tagged_current_df)
        )
    )

    def build_stat_exprs(name: str) -> dict[str, Column]:
        value = named(name)
        labelled_value = when(
            ~is_current & lit(name in numeric_cols), value.try_cast("double")
        )
        return {
            "labelled_count": count_if(~is_current & value.isNotNull()),
            "current_count": count_if(is_current & value.isNotNull()),
            "labelled_missing": count_if(~is_current & value.isNull()),
            "current_missing": count_if(is_current & value.isNull()),
            "low": F.min(labelled_value),
            "high": F.max(labelled_value),
        }

    totals = broadcast_if_small(
        aggregate_columns(combined_df, features, build_stat_exprs, "feature")
    )
    feature_groups = (numeric_cols, "double", _numeric_distances), (
        categorical_cols,
        "string",
        _categorical_distances,
    )
    distance_dfs = [
        distance_func(_count_feature_values(combined_df, columns, data_type), totals)
        for columns, data_type, distance_func in feature_groups
        if columns
    ]
    drift_df = totals.drop("low", "high").join(
        union_all(distance_dfs), "feature", "left"
    )
    return drift_df.fillna(0, "unseen_count")


def _count_feature_values(
    df: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    """Count ``labelled`` and ``current`` rows per ``feature`` and ``value``."""
    cast_df = df.withColumns({name: named(name).cast(data_type) for name in columns})
    long_df = cast_df.unpivot(
        "_is_current", quote_identifiers(columns), "feature", "value"
    ).dropna()
    is_current = col("_is_current")
    return long_df.groupBy("feature", "value").agg(
        count_if(~is_current).alias("labelled"), count_if(is_current).alias("current")
    )


def _proportion_diff(labelled: Column, current: Column) -> Column:
    return try_divide(labelled, "labelled_count") - try_divide(current, "current_count")


def _categorical_distances(counts: DataFrame, totals: DataFrame) -> DataFrame:
    labelled = col("labelled")
    current = col("current")
    return (
        counts.join(totals, "feature")
        .groupBy("feature")
        .agg(
            F.sum(when(labelled == 0, current)).alias("unseen_count"),
            (F.sum(F.abs(_proportion_diff(labelled, current))) / 2).alias("distance"),
        )
    )


def _numeric_distances(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic and unseen count for each numeric feature.

    Finds the minimum and maximum CDF difference within each range bucket, then offsets them by
    the cumulative difference of the preceding buckets.
    """
    counts = materialize(counts)
    bucket_window = Window.partitionBy("feature", "range").orderBy("value")
    is_in_range = coalesce(col("value").between(col("low"), col("high")), lit(False))
    offset = F.sum("net").over(Window.partitionBy("feature").orderBy("range")) - col(
        "net"
    )
    max_cdf_diff = greatest(
        F.abs(offset + col("highest")), F.abs(offset + col("lowest"))
    )
    return (
        counts.withColumn("range", range_bucket_id(counts, "value"))
        .join(totals, "feature")
        .withColumn(
            "gap",
            _proportion_diff(
                F.sum("labelled").over(bucket_window),
                F.sum("current").over(bucket_window),
            ),
        )
        .groupBy("feature", "range")
        .agg(
            F.max("gap").alias("highest"),
            F.min("gap").alias("lowest"),
            max_by("gap", "value").alias("net"),
            F.sum(when(~is_in_range, col("current"))).alias("unseen"),
        )
        .withColumn("widest", max_cdf_diff)
        .groupBy("feature")
        .agg(F.sum("unseen").alias("unseen_count"), F.max("widest").alias("distance"))
    )
