"""Jobs that preprocess raw records into encoded tables, train/test splits and feature vectors."""

from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, desc, get, lit, nullifzero

from tablewright.functions.columns import array_literal
from tablewright.operators import sampling
from tablewright.operators.duplicates import drop_duplicates
from tablewright.operators.rows import rename_by_position, drop_missing, preview
from tablewright.plans.employees import (
    ATTRITION_INPUTS,
    MODEL_READY,
    NUMBERS,
    SCALED,
    SCALED_NUMBERS,
    load_distinct_records,
    load_labelled_employees,
    load_outcomes,
    load_parsed_exports,
    records,
    load_scorable_employees,
)
from tablewright.plans.tasks import salary_task
from tablewright.preparation.estimators import ModeImputer, OneHotEncoder
from tablewright.preparation.recipe import Preparation, Recipe
from tablewright.preparation.steps import TextNormalizer
from tablewright.preparation.vocabulary import fit_vocabularies
from tablewright.session import run_in_parallel
from tablewright.sources.csv_lines import select_valid_rows, rejected_lines
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import EMPLOYEE, EMPLOYEE_FIELDS, read_table
from tablewright.storage import create_local_table, materialize, scoped

PREVIEW_COLUMNS = (*NUMBERS, "gender", "attrition")

NAMED_RIVALS = 256
"""Maximum number of other mode candidates to filter by name; above it, all departments are read."""


def prepare_scaled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, encode and scale the employee records, and write them as CSV to "prepared"."""
    output = OutputFolder.for_job(spark, "prepare_scaled", data_dir, output_dir)
    deduplicated = load_distinct_records(spark, data_dir).drop("employee_id")
    return _prepare_and_write(deduplicated, "row_id", SCALED, output)


def prepare_model_ready(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and encode labelled employees, and write them as CSV to "prepared".

    Scaling is skipped because it must follow the train/test split. Each field's first one-hot
    column is dropped so that linear models have a unique solution.
    """
    output = OutputFolder.for_job(spark, "prepare_model_ready", data_dir, output_dir)
    labelled = load_labelled_employees(spark, data_dir)
    return _prepare_and_write(labelled, "employee_id", MODEL_READY, output)


def prepare_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess only valid CSV lines into "prepared", and write rejected ones to "quarantine"."""
    output = OutputFolder.for_job(spark, "prepare_from_csv", data_dir, output_dir)
    parsed = load_parsed_exports(spark, data_dir)
    valid = select_valid_rows(parsed, EMPLOYEE).drop("file_name")
    deduplicated, _ = run_in_parallel(
        spark,
        lambda: materialize(drop_duplicates(valid, "line_id").drop("employee_id")),
        lambda: output.write_table("quarantine", rejected_lines(parsed)),
    )
    return _prepare_and_write(deduplicated, "line_id", SCALED, output)


def preview_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five scaled records, rounded to three decimals, without one-hot columns."""
    deduplicated = load_distinct_records(spark, data_dir, "row_id", *PREVIEW_COLUMNS)
    recipe = replace(SCALED_NUMBERS, label_encoded=SCALED.label_encoded)
    return preview(recipe.fit(deduplicated).transform(deduplicated), "row_id")


def stage_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and columns of the records after each preprocessing stage."""
    raw = records(spark, data_dir)
    raw_count, distinct_count, (vocabularies, _) = run_in_parallel(
        spark,
        raw.count,
        drop_duplicates(raw, "row_id").count,
        lambda: fit_vocabularies(raw, list(SCALED.one_hot), SCALED.normalized),
    )
    selected = raw.drop("row_id", "employee_id")
    scalar_columns = selected.drop(*SCALED.one_hot).columns
    stages = [
        ("raw", EMPLOYEE_FIELDS, raw_count),
        ("deduplicated", EMPLOYEE_FIELDS, distinct_count),
        ("selected", selected.columns, distinct_count),
        ("encoded", scalar_columns, distinct_count),
    ]
    base_shapes = create_local_table(
        spark,
        [
            (stage, position, name, row_count)
            for stage, columns, row_count in stages
            for position, name in enumerate(columns, start=1)
        ],
        "stage string, column_no int, column_name string, row_count long",
    )
    encoder = OneHotEncoder(SCALED.one_hot).with_vocabularies(vocabularies)
    one_hot_names = encoder.name_table(spark, first_place=len(scalar_columns) + 1)
    position = col("place").cast("int")
    return base_shapes.union(
        one_hot_names.select(lit("encoded"), position, "name", lit(distinct_count))
    )


def fit_preparation_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit preprocessing on labelled employees, save it, and return the reloaded state."""
    output = OutputFolder.for_job(spark, "fit_preparation_state", data_dir, output_dir)
    return _fit_and_reload(spark, data_dir, output).state_table(spark)


def apply_saved_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess current employees using saved state fitted only on labelled employees."""
    output = OutputFolder.for_job(
        spark, "apply_saved_preparation", data_dir, output_dir
    )
    preparation = _fit_and_reload(spark, data_dir, output)
    current = load_scorable_employees(spark, data_dir, preparation, output)
    return preparation.without("attrition").transform(current)


@scoped
def encode_named_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the active department and city one-hot columns for each feed message.

    The pipeline is fitted on the employee records, saved to "pipeline", then reloaded and applied.
    An unseen category sets no column, so its column name and position are null.
    """
    output = OutputFolder.for_job(
        spark, "encode_named_indicators", data_dir, output_dir
    )
    # Duplicates affect only the mode, not the categories, so the encoder can be fitted on counts.
    category_counts = materialize(
        records(spark, data_dir).groupBy(*SCALED.one_hot).count()
    )
    stages = [
        TextNormalizer(SCALED.normalized),
        ModeImputer(SCALED.mode_filled).fit(
            _load_department_mode_candidates(spark, data_dir, category_counts)
        ),
        OneHotEncoder(SCALED.one_hot, spread=True),
    ]
    pipeline_model = Pipeline(stages=stages).fit(category_counts)
    pipeline_model.write().overwrite().save(output.path("pipeline"))
    feed = read_table(spark, data_dir, "employee_feed").select(
        "message_id", *SCALED.one_hot
    )
    encoded = PipelineModel.load(output.path("pipeline")).transform(feed.distinct())

    names = encoded.columns[1:]
    renamed = rename_by_position(encoded)
    message_id, *one_hot_columns = map(col, renamed.columns)
    columns = [message_id.alias("message_id"), lit(len(names)).alias("indicator_count")]
    for prefix in SCALED.one_hot.values():
        indices = [i for i, name in enumerate(names) if name.startswith(f"{prefix}_")]
        flags = array([one_hot_columns[i] for i in indices]).cast("array<int>")
        position = nullifzero(array_position(flags, 1)).cast("int") + min(
            indices, default=0
        )
        name = get(array_literal(names, "array<string>"), position - 1)
        output_column = f"{prefix.lower()}_column"
        columns += [name.alias(output_column), position.alias(f"{output_column}_no")]
    return renamed.select(columns)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled employee's salary label and unscaled feature vector for regression."""
    labelled = load_labelled_employees(spark, data_dir)
    preparation = MODEL_READY.fit(labelled)
    prepared = preparation.transform(labelled)
    task = salary_task(prepared, preparation)
    return prepared.select(
        "employee_id", task.label.alias("label"), task.layout.vector().alias("features")
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 20% of labelled employees, rounded up, to "test" and the rest to "train"."""
    split = sampling.random_split(
        materialize(load_outcomes(spark, data_dir)), "employee_id"
    )
    return split.table.withColumn("split_name", split.part_name)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact 80/20 train/test split of labelled employees, stratified by attrition."""
    employees = materialize(load_outcomes(spark, data_dir))
    split = sampling.stratified_split(employees, "employee_id", "attrition")
    return split.table.select(
        *employees.columns,
        split.class_quota.alias("class_train_rows"),
        split.part_name.alias("split_name"),
    )


def split_then_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split first, then fit preprocessing on the training set only to prevent data leakage."""
    split = sampling.random_split(
        load_labelled_employees(spark, data_dir), "employee_id"
    )
    preparation = replace(SCALED_NUMBERS, mode_filled=("department",)).fit(split.train)
    return preparation.transform(split.table).select(
        "employee_id",
        "attrition",
        split.part_name.alias("split_name"),
        *NUMBERS,
        "department",
    )


def _load_department_mode_candidates(
    spark: SparkSession, data_dir: str, tally: DataFrame
) -> DataFrame:
    """Load the ``department`` of each distinct record whose department could be the mode.

    Deduplication can only reduce a count. A department whose raw count is below the largest
    department's distinct count cannot be the mode or tie for it, so it need not be deduplicated.
    """
    department = col("department")
    raw_counts = (
        drop_missing(tally, "department")
        .groupBy(department)
        .agg(F.sum("count").alias("rows"))
    )
    ranked = raw_counts.orderBy(desc("rows"), department).take(NAMED_RIVALS + 2)
    is_largest = department.isin([name for name, _ in ranked[:1]])
    largest = load_distinct_records(spark, data_dir, "department", where=is_largest)
    min_count = largest.count()
    candidates = [name for name, row_count in ranked[1:] if row_count >= min_count]
    if not candidates:
        return largest
    is_candidate = (
        department.isin(candidates) if len(candidates) <= NAMED_RIVALS else ~is_largest
    )
    return largest.union(
        load_distinct_records(spark, data_dir, "department", where=is_candidate)
    )


def _prepare_and_write(
    deduplicated: DataFrame, key: str, recipe: Recipe, output: OutputFolder
) -> DataFrame:
    """Return the prepared table and write it as CSV, with one-hot arrays expanded and no key."""
    preparation = recipe.fit(deduplicated)
    prepared = preparation.transform(deduplicated)
    output.write_csv("prepared", preparation.indicators.spread(prepared.drop(key)))
    return prepared


@scoped
def _fit_and_reload(
    spark: SparkSession, data_dir: str, output: OutputFolder
) -> Preparation:
    ATTRITION_INPUTS.fit(load_labelled_employees(spark, data_dir)).save(output)
    return Preparation.load(output)
