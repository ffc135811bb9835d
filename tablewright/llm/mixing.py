"""Mix data sources to target weights using entropy balancing.

Among all document weightings that meet each source's target word count, entropy balancing picks
the one closest to the original corpus. The dual problem is convex, with one Lagrange multiplier
(``tilt``) per source, and its solution gives each document the sampling rate
``min(max_copies, exp(tilt * size))``. Newton's method solves for all tilts at once, using one
aggregation per iteration. The sampling rates are then rounded to integer copy counts.

Per-source state stays in Spark tables, so there is no limit on the number of sources.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
)

from tablewright.functions.columns import named
from tablewright.functions.draws import DEFAULT_SEED, uniform
from tablewright.llm.expressions import unique_column_name
from tablewright.llm.grouping import look_up_small
from tablewright.operators.ordering import with_rank
from tablewright.storage import (
    drop_unused_scratch_tables,
    materialize,
    scoped,
    materialize_by_size,
)

MAX_NEWTON_STEPS = 100
TOLERANCE = 1e-6
"""Convergence tolerance relative to a source's target, with an absolute floor of half a word."""


def source_sizes(
    docs: DataFrame, *, source: str = "source", size: str = "size"
) -> DataFrame:
    """Sum document sizes into ``source_size`` for each ``source``, including null."""
    total_size = coalesce(F.sum(named(size)), lit(0))
    return docs.groupBy(named(source).alias("source")).agg(
        total_size.alias("source_size")
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column, assigned round-robin to sources sorted by code point, nulls last."""
    ranked = with_rank(sources, [asc_nulls_last("source")], "rank")
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", lit([float(w) for w in weights])[weight_index]
    ).drop("rank")


def allocate_targets(sources: DataFrame, scale: float, max_copies: int) -> DataFrame:
    """Add a ``target`` column that splits ``scale`` times the total size by ``weight``.

    Targets are capped at ``max_copies`` times ``source_size``. Any excess is redistributed by
    weight among the remaining sources until none exceeds its cap or all are capped.
    """
    sources = materialize_by_size(sources)
    weight = col("weight")
    cap = col("source_size").cast("double") * max_copies
    budget = scale * (sources.agg(F.sum("source_size")).first()[0] or 0)
    size_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = cap <= size_per_weight * weight
        capped_count, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(size_per_weight * weight, cap))
        size_per_weight = max(
            size_per_weight, (budget - (capped_size or 0)) / uncapped_weight
        )
        prev_capped_count = capped_count


@dataclass(frozen=True)
class Mixer:
    """Fit sampling plans from document sizes and apply them to any table of the same documents.

    By default, divergence from the original corpus is measured over documents, so as few as
    possible change: long documents are repeated first when upsampling and dropped first when
    downsampling. With ``keep_lengths``, it is measured over words, and all documents in a source
    share the same sampling rate.

    Null is treated as a regular source. Documents get zero copies if their size is 0 or null, or
    their source has no target. Duplicate rows are counted separately and get the same copy count.
    """

    max_copies: int = 2
    keep_lengths: bool = False
    seed: int = DEFAULT_SEED
    key: str = "doc_id"
    source: str = "source"
    size: str = "size"

    @scoped
    def fit(self, docs: DataFrame, targets: DataFrame) -> DataFrame:
        """Return one sampling plan per source, given one ``target`` row per ``source``.

        The total size of a source's copies is within half its longest document of the target,
        capped at ``max_copies`` times the source size. Results are deterministic regardless of
        partitioning.
        """
        projected = docs.select(named(self.source), self._size(), self._draw())
        nonempty_docs = materialize(projected.toDF("source", "size", "draw")).filter(
            col("size") > 0
        )
        size_counts = materialize(
            nonempty_docs.groupBy("source", "size").agg(count("*").alias("documents"))
        )
        sources = _init_solver_state(
            size_counts, targets, self.max_copies, self.keep_lengths
        )
        plans = _with_cutoffs(
            nonempty_docs,
            _solve_tilts(size_counts, sources, self.max_copies),
            self.max_copies,
        )
        return materialize_by_size(
            plans.select("source", "source_size", "target", "tilt", "unit", "cutoff")
        )

    def apply(self, docs: DataFrame, plans: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target``, ``rate`` and ``copies`` columns to each document."""
        plan_col_name = unique_column_name(docs, "plan")
        plan_lookup = plans.select(
            "source", struct(*plans.columns).alias(plan_col_name)
        )
        plan = col(plan_col_name)
        size = self._size()
        draw = self._draw()
        rate = when(
            (size > 0) & plan.isNotNull(), _sampling_rate(plan, size, self.max_copies)
        )
        docs_with_rates = look_up_small(
            docs, named(self.source), plan_lookup, draw
        ).withColumns(
            {
                "source_size": coalesce(plan["source_size"], lit(0)),
                "target": coalesce(plan["target"], lit(0.0)),
                "rate": rate.otherwise(0.0),
            }
        )
        extra_copy = when(
            _pareto_priority(col("rate"), draw) <= plan["cutoff"], 1
        ).otherwise(0)
        return docs_with_rates.withColumn("copies", floor("rate") + extra_copy).drop(
            plan_col_name
        )

    def _size(self) -> Column:
        return named(self.size).cast("long")

    def _draw(self) -> Column:
        return uniform(named(self.key), "mixing", self.seed)


def repeat_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times to produce the mixed dataset."""
    copy_col_name = unique_column_name(df, "copy")
    repeats = array_repeat(lit(0), col("copies").cast("int"))
    return df.withColumn(copy_col_name, explode(repeats)).drop(copy_col_name)


def _plan_struct() -> Column:
    return struct("source_size", "target", "tilt", "unit")


def _exposure(plan: Column, size: Column) -> Column:
    """Return the coefficient of the tilt: ``size / unit``, or 1 if the source's unit is null."""
    return coalesce(size / plan["unit"], lit(1.0))


def _sampling_rate(plan: Column, size: Column, max_copies: int) -> Column:
    tilted_rate = least(
        exp(plan["tilt"] * _exposure(plan, size)), lit(float(max_copies))
    )
    return (
        when(plan["target"] <= 0, 0.0)
        .when(plan["target"] >= max_copies * plan["source_size"], float(max_copies))
        .otherwise(tilted_rate)
    )


def _init_solver_state(
    cells: DataFrame, targets: DataFrame, max_copies: int, keep_lengths: bool
) -> DataFrame:
    """Initialize each source with zero tilt and ``low`` and ``high`` bounds on the solution."""
    sources = cells.groupBy("source").agg(
        F.sum(col("size") * col("documents")).alias("source_size"),
        F.sum("documents").alias("source_documents"),
        F.min("size").alias("shortest"),
    )
    target_lookup = targets.select(
        col("source").alias("wanted"), col("target").cast("double")
    )
    mean_size = col("source_size") / col("source_documents")
    target_ratio = least(col("target") / col("source_size"), lit(float(max_copies)))
    # At this tilt even the shortest document reaches the target ratio, so it bounds the solution.
    tilt_bound = log(target_ratio) / _exposure(_plan_struct(), col("shortest"))
    return (
        sources.join(target_lookup, col("source").eqNullSafe(col("wanted")), "left")
        .fillna(0.0, "target")
        .withColumns({"tilt": lit(0.0), "unit": when(lit(not keep_lengths), mean_size)})
        .withColumn("low", least(tilt_bound, lit(0.0)))
        .withColumn("high", greatest(tilt_bound, lit(0.0)))
        .drop("wanted", "shortest")
    )


@scoped
def _solve_tilts(cells: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Solve the dual with Newton's method. The gradient for each source is ``supply - target``.

    The Hessian is diagonal. Capped documents do not contribute to it, so a step can overshoot.
    The solver falls back to bisection when a step lands outside the current bounds.
    """
    columns = sources.columns
    size = col("size")
    tilt = col("tilt")
    target = col("target")
    rate = _sampling_rate(_plan_struct(), size, max_copies)
    expected_size = col("documents") * size * rate
    curvature = when(rate < max_copies, expected_size * _exposure(_plan_struct(), size))

    gradient = col("supply") - target
    capped_target = least(target, col("source_size") * max_copies)
    converged = F.abs(col("supply") - capped_target) <= greatest(
        TOLERANCE * target, lit(0.5)
    )
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(gradient, col("curvature"))
    next_tilt = (
        when(converged, tilt)
        .when(newton_tilt.between(low, high), newton_tilt)
        .otherwise((low + high) / 2)
    )

    sources = materialize_by_size(sources)
    for _ in range(MAX_NEWTON_STEPS):
        next_state = materialize_by_size(
            look_up_small(cells, col("source"), sources, size)
            .groupBy(*columns)
            .agg(
                _exact_sum(expected_size).alias("supply"),
                _exact_sum(curvature).alias("curvature"),
            )
            .withColumns(
                {
                    "tilt": next_tilt,
                    "low": low,
                    "high": high,
                    "solved": converged | (target <= 0),
                }
            )
        )
        drop_unused_scratch_tables(next_state)
        sources = next_state.select(*columns)
        if next_state.filter(~col("solved")).isEmpty():
            return sources
    raise ArithmeticError(
        f"the rates miss their targets after {MAX_NEWTON_STEPS} Newton steps"
    )


def _exact_sum(value: Column) -> Column:
    """Sum as fixed-point decimals so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(28,6)")).cast("double")


def _pareto_priority(rate: Column, draw: Column) -> Column:
    """Return the Pareto sampling priority, or null if ``rate`` is an integer.

    The priority is below 0.5 with probability equal to the fractional part of ``rate``.
    """
    fraction = rate - floor(rate)
    weighted_draw = draw * (1 - fraction)
    return when(
        fraction > 0, try_divide(weighted_draw, weighted_draw + fraction * (1 - draw))
    )


def _with_cutoffs(docs: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Add the priority ``cutoff`` for rounding up that brings each source closest to its target.

    A source's n priorities are bucketed into sqrt(n) bands. Cumulative band totals identify the
    band in which the target is reached, so only that band needs to be sorted.
    """
    size = col("size")
    band = col("band")
    source = col("source")
    rate = _sampling_rate(_plan_struct(), size, max_copies)
    banded_docs = (
        look_up_small(docs, source, sources, col("draw"))
        .withColumns(
            {
                "whole": floor(rate) * size,
                "priority": _pareto_priority(rate, col("draw")),
            }
        )
        .withColumn("band", floor(col("priority") * sqrt("source_documents")))
    )
    source_window = Window.partitionBy("source")
    preceding_size = F.sum("optional").over(source_window.orderBy("band")) - col(
        "optional"
    )
    cutoff_bands = (
        banded_docs.groupBy("source", "target", "band")
        .agg(
            F.sum("whole").alias("whole"),
            F.sum(when(band >= 0, size)).alias("optional"),
        )
        .withColumn(
            "lacking",
            col("target") - F.sum("whole").over(source_window) - preceding_size,
        )
        .filter(col("lacking") > 0)
        .groupBy("source")
        .agg(F.max("band").alias("last_band"), F.min("lacking").alias("lacking"))
    )

    cumulative_midpoint = (
        F.sum("size").over(source_window.orderBy("priority")) - size / 2
    )
    band_start = band / sqrt("source_documents")
    cutoffs = (
        look_up_small(
            banded_docs, source, materialize_by_size(cutoff_bands), col("draw")
        )
        .filter(band == col("last_band"))
        .groupBy("source", "lacking", band_start.alias("start"), "priority")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "taken", when(cumulative_midpoint <= col("lacking"), col("priority"))
        )
        .groupBy(source.alias("rounded"))
        .agg(F.max(coalesce("taken", "start")).alias("cutoff"))
    )
    return sources.join(cutoffs, source.eqNullSafe(col("rounded")), "left")
