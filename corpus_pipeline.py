"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve their input columns. Each result is materialized to shared storage, so
losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tablewright.functions.columns import named
from tablewright.llm import jobs
from tablewright.llm.bpe.columns import resolve_tokenizer_path
from tablewright.llm.expressions import WORD_PATTERN
from tablewright.llm.jaccard.join import drop_near_duplicates
from tablewright.llm.line_dedup import remove_boilerplate_lines
from tablewright.llm.tables import read_table
from tablewright.storage import drop_unused_scratch_tables, materialize, scoped


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    scored_df = jobs.train_quality_model(docs, sf_dir).score(_wrap_rows(docs))
    return _unwrap_rows(scored_df.filter(col("score") >= jobs.MIN_QUALITY_SCORE))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many sources and recompute ``n_chars``.

    Each such line is kept only in the first document that contains it. Documents left without
    words are dropped; documents that had no words to begin with are kept.
    """
    deduped_df = remove_boilerplate_lines(_wrap_rows(docs), keep_first=True)
    filtered_df = deduped_df.filter(
        (col("n_lines_removed") == 0) | col("text").rlike(WORD_PATTERN)
    )
    return _unwrap_rows(filtered_df).withColumn("n_chars", length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, dropping empty documents."""
    return jobs.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with packed token ids, plus digests of the ids and the decoded text."""
    return jobs.tokenize(docs, resolve_tokenizer_path(jobs.TOKENIZER))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


@scoped
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        drop_unused_scratch_tables(docs)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the row in a struct to avoid column name collisions."""
    row = struct(*map(named, docs.columns)).withField("text", lit(""))
    return docs.select("doc_id", "source", "text", row.alias("row"))


def _unwrap_rows(wrapped_df: DataFrame) -> DataFrame:
    row = col("row").withField("text", col("text"))
    return wrapped_df.select(row.alias("row")).select("row.*")
