"""Streaming jobs for the personnel tables.

Each job processes all available files, stops, and returns the current state of its output table.
Rerun it with the same ``work_dir`` to resume from the checkpoint with exactly-once semantics, even
after a crash. Without a ``work_dir`` it starts from the beginning in a scratch folder. Results do
not depend on micro-batch boundaries or arrival order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tablewright.evaluation.classification import (
    confusion_counts,
    with_classification_metrics,
)
from tablewright.functions.text import is_lower
from tablewright.models.linear import LogisticClassifier
from tablewright.models.saving import load_model, save_model
from tablewright.operators.profiling import aggregate_columns, moments
from tablewright.plans.employees import (
    CLEANING,
    NUMBERS,
    load_distinct_records,
    load_first_records,
)
from tablewright.plans.tasks import attrition_task, build_attrition_training_set
from tablewright.preparation.recipe import Preparation
from tablewright.sources.csv_lines import (
    select_valid_rows,
    parse_lines,
    rejected_lines,
    tally_by_file,
)
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import EMPLOYEE, EMPLOYEE_FIELDS, stream_table
from tablewright.storage import scoped
from tablewright.streaming.deduplication import deduplicate_stream
from tablewright.streaming.runs import StreamFolder
from tablewright.streaming.tables import UpsertTable


def stream_load_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load incoming CSV lines into "employees" or "quarantine", and return row counts per file."""
    folder = StreamFolder.at(spark, work_dir)
    parsed = parse_lines(stream_table(spark, data_dir, "employee_csv_lines"), EMPLOYEE)
    tables = folder.append_to_tables(
        parsed,
        employees=lambda lines: select_valid_rows(lines, EMPLOYEE),
        quarantine=rejected_lines,
        tallies=tally_by_file,
    )
    totals = (F.sum(name).alias(name) for name in ("loaded_rows", "rejected_rows"))
    return tables["tallies"].groupBy("file_name").agg(*totals)


def stream_deduplicate_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append distinct feed records to "records", dropping duplicates however late they arrive."""
    folder = StreamFolder.at(spark, work_dir)
    feed = stream_table(spark, data_dir, "employee_feed").select(*EMPLOYEE_FIELDS)
    return folder.append_to_table("records", deduplicate_stream(feed, EMPLOYEE_FIELDS))


@scoped
def stream_clean_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append deduplicated messages to "cleaned", using preprocessing fitted once on the export."""
    folder = StreamFolder.at(spark, work_dir)
    artifacts = folder.fit_once(
        "preparation",
        lambda output: CLEANING.fit(load_distinct_records(spark, data_dir)).save(
            output
        ),
    )
    messages = _read_deduplicated_feed(spark, data_dir, *EMPLOYEE_FIELDS)
    return folder.append_to_table(
        "cleaned", Preparation.load(artifacts).clean(messages)
    )


def stream_upsert_employees(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert feed changes into a table seeded with each employee's first exported record.

    The latest ``changed_at`` takes precedence, with ties broken by the highest ``message_id``, so
    late-arriving data never overwrites a newer record.
    """
    folder = StreamFolder.at(spark, work_dir)
    changes = stream_table(spark, data_dir, "employee_feed").select(
        *EMPLOYEE_FIELDS, "message_id", "changed_at"
    )
    version_cols = ["changed_at", "message_id"]
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = UpsertTable(
        spark,
        folder.path("employees"),
        changes.schema,
        ["employee_id"],
        version_cols,
        buckets=num_buckets,
    )
    null_versions = {
        name: lit(None).cast(changes.schema[name].dataType) for name in version_cols
    }
    table.seed(load_first_records(spark, data_dir).withColumns(null_versions))
    folder.for_each_batch(changes, table.upsert)
    return table.read()


def stream_daily_quality(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count missing values and lowercase city names in the feed's messages, by change date."""
    folder = StreamFolder.at(spark, work_dir)
    quality_checks = {
        "missing_age": col("age").isNull(),
        "missing_department": col("department").isNull(),
        "missing_experience": col("years_experience").isNull(),
        "missing_salary": col("monthly_salary").isNull(),
        "lowercase_cities": is_lower(col("city")),
    }
    change_date = col("changed_at").cast("date").alias("change_date")
    flags = (condition.alias(name) for name, condition in quality_checks.items())
    flagged_df = _read_deduplicated_feed(spark, data_dir, change_date, *flags)
    daily_counts = flagged_df.groupBy("change_date").agg(
        count("*").alias("messages"),
        *(count_if(name).alias(name) for name in quality_checks)
    )
    return folder.keep_up_to_date("daily_quality", daily_counts, ["change_date"])


def stream_running_statistics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the running count, mean, stddev, min and max of each numeric column in the feed."""
    folder = StreamFolder.at(spark, work_dir)
    messages = _read_deduplicated_feed(spark, data_dir, *NUMBERS)
    statistics = aggregate_columns(messages, NUMBERS, moments, "feature")
    return folder.keep_up_to_date("statistics", statistics, ["feature"])


def stream_score_attrition(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append each incoming employee's attrition probability to "scores".

    The model is trained and saved on the first run. Employees with a gender value not seen in
    training go to "quarantine".
    """
    folder = StreamFolder.at(spark, work_dir)

    def fit(output: OutputFolder) -> None:
        training_set = build_attrition_training_set(spark, data_dir)
        training_set.preparation.save(output)
        save_model(LogisticClassifier().fit(training_set.examples), output)

    artifacts = folder.fit_once("model", scoped(fit))
    preparation = Preparation.load(artifacts)
    model = load_model(artifacts)
    scoring_prep = preparation.without("attrition")

    def score_employees(employees: DataFrame) -> DataFrame:
        valid_df, _ = scoring_prep.labels.split_off_unknown(employees)
        features_df = scoring_prep.for_models(
            valid_df.filter(lit(model.saw_both_classes))
        )
        scored_df = model.transform(
            attrition_task(features_df, preparation).unlabelled(features_df)
        )
        return scored_df.select(col("id").alias("employee_id"), "score")

    def select_quarantined(employees: DataFrame) -> DataFrame:
        return scoring_prep.labels.split_off_unknown(employees)[1]

    deduplicated_df = deduplicate_stream(
        stream_table(spark, data_dir, "current_employees"), ["employee_id"]
    )
    tables = folder.append_to_tables(
        deduplicated_df, scores=score_employees, quarantine=select_quarantined
    )
    return tables["scores"]


def stream_daily_classifier_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute confusion matrix counts and classification metrics by model and score date."""
    folder = StreamFolder.at(spark, work_dir)
    scores = stream_table(spark, data_dir, "attrition_scores")
    keys = ["model_name", "score_date"]
    dated_scores = scores.withColumn("score_date", col("scored_at").cast("date"))
    return folder.keep_up_to_date(
        "daily_metrics",
        with_classification_metrics(confusion_counts(dated_scores, keys)),
        keys,
    )


def _read_deduplicated_feed(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Stream ``message_id`` and the given feed columns, dropping redelivered messages."""
    feed = stream_table(spark, data_dir, "employee_feed")
    return deduplicate_stream(feed.select("message_id", *columns), ["message_id"])
