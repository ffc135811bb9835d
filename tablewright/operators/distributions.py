"""Histograms and kernel density estimates of numeric columns, returned as DataFrames."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    rint,
    sequence,
    stddev_samp,
    when,
)

from tablewright.functions.columns import named
from tablewright.operators.rows import drop_missing
from tablewright.storage import create_local_table

DEFAULT_BINS = 15
DEFAULT_POINTS = 200

# In double precision the normal density underflows to zero beyond this many standard deviations.
_KERNEL_CUTOFF = 39
_CELLS_PER_BANDWIDTH = 64


def histogram(df: DataFrame, column: str, bins: int = DEFAULT_BINS) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum.

    Bins are left-inclusive, and the last also includes the maximum. Empty bins have a count of 0.
    A constant column spans its value plus and minus 0.5; a column with no values returns no rows.
    """
    values = _non_missing_values(df, column)
    low, high = values.agg(F.min("value"), F.max("value")).first()
    if low is None:
        schema = "bin_no int, bin_start double, bin_end double, row_count long"
        return create_local_table(df.sparkSession, [], schema)
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = lit([low + (high - low) * i / bins for i in range(bins)] + [high])
    value, bin_no = col("value"), col("bin_no")
    # Find the nearest edge by division, then compare against it so rounding can't change the bin.
    nearest_edge = rint((value - low) / (high - low) * bins).cast("int")
    assigned_bin = least(
        nearest_edge + (value >= edges[nearest_edge]).cast("int"), lit(bins)
    )
    all_bins = df.sparkSession.range(1, bins + 1, numPartitions=1).select(
        col("id").cast("int").alias("bin_no"), lit(0).alias("rows")
    )
    counts = (
        values.select(assigned_bin.alias("bin_no"), lit(1).alias("rows"))
        .unionByName(all_bins)
        .groupBy("bin_no")
        .agg(F.sum("rows").alias("row_count"))
    )
    return counts.select(
        "bin_no",
        edges[bin_no - 1].alias("bin_start"),
        edges[bin_no].alias("bin_end"),
        "row_count",
    )


def density(
    df: DataFrame,
    column: str,
    points: int = DEFAULT_POINTS,
    bins: int = DEFAULT_BINS,
    exact: bool = True,
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth on a uniform grid from minimum to maximum.

    ``scaled_count`` is the density scaled to match a histogram with ``bins`` bins. Equal values are
    aggregated before the kernel is evaluated. If ``exact`` is False, values are binned to 1/64 of
    the bandwidth, which is invisible in a plot and far cheaper for high-cardinality columns.
    Returns no rows if there are fewer than two distinct values.
    """
    values = _non_missing_values(df, column)
    value = col("value")
    count, stddev, low, high = values.agg(
        F.count("*"), stddev_samp(value), F.min(value), F.max(value)
    ).first()
    if low == high:
        schema = "point_no int, x double, density double, scaled_count double"
        return create_local_table(df.sparkSession, [], schema)
    bandwidth = stddev * count**-0.2
    spacing = (high - low) / (points - 1)

    if exact:
        weighted_values = values.groupBy("value").agg(F.count("*").alias("rows"))
    else:
        cell = floor((value - low) / bandwidth * _CELLS_PER_BANDWIDTH)
        weighted_values = values.groupBy(cell).agg(
            avg(value).alias("value"), F.count("*").alias("rows")
        )

    grid_index = col("place")
    x = when(grid_index == points - 1, high).otherwise(
        low + (high - low) * grid_index / (points - 1)
    )
    nearest_index = rint((value - low) / spacing).cast("int")
    radius = min(math.ceil(_KERNEL_CUTOFF * bandwidth / spacing), points)
    support_indices = sequence(
        greatest(nearest_index - radius, lit(0)),
        least(nearest_index + radius, lit(points - 1)),
    )
    distance = (x - value) / bandwidth
    contributions = weighted_values.withColumn(
        "place", explode(support_indices)
    ).select("place", (col("rows") * exp(-0.5 * distance * distance)).alias("height"))
    all_points = df.sparkSession.range(0, points, numPartitions=1).select(
        col("id").cast("int").alias("place"), lit(0.0).alias("height")
    )
    density_estimate = F.sum("height") / (count * bandwidth * math.sqrt(math.tau))
    curve = (
        contributions.unionByName(all_points)
        .groupBy("place")
        .agg(density_estimate.alias("density"))
    )
    return curve.select(
        (grid_index + 1).alias("point_no"),
        x.alias("x"),
        "density",
        (col("density") * (count * (high - low) / bins)).alias("scaled_count"),
    )


def _non_missing_values(df: DataFrame, column: str) -> DataFrame:
    return drop_missing(df.select(named(column).cast("double").alias("value")), "value")
