"""Jobs that run the corpus operators on the tables in a data directory with default settings."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    struct,
    transform,
)

from tablewright.functions.columns import named
from tablewright.llm import mixing
from tablewright.llm.bpe.columns import encode, resolve_tokenizer_path
from tablewright.llm.expressions import word_count
from tablewright.llm.html.extraction import extract_main_text, fit_block_classifier
from tablewright.llm.jaccard.join import jaccard_join
from tablewright.llm.jaccard.shingles import SimilarityConfig
from tablewright.llm.line_dedup import remove_boilerplate_lines
from tablewright.llm.quality.classifier import QualityModel, fit_quality_model
from tablewright.llm.quality.rules import apply_quality_rules
from tablewright.llm.secret_scan import BASE_DETECTORS, find_secrets
from tablewright.llm.tables import read_table
from tablewright.llm.url_filters import ALLOW, BLOCK, RULE_SCHEMA, judge_urls
from tablewright.storage import create_local_table, materialize, scoped

TOKENIZER = "word_bpe_49k.json"
CLOSE_COPIES = SimilarityConfig(shingle_words=4, percent=85)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MIXER = mixing.Mixer(max_copies=2)
MIN_QUALITY_SCORE = 0.3
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenize(docs, resolve_tokenizer_path(TOKENIZER)).drop("token_ids")


def tokenize(docs: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Replace ``text`` with packed ``token_ids``, a token count and round-trip audit digests."""
    tokenized = encode(docs, tokenizer, packed=True, round_trip=True, keep_text=False)
    digests = {
        "ids_sha256": sha2("token_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return tokenized.withColumns(digests).drop("decoded")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end`` spans without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_secrets(docs, keep_text=False).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and number of directly linked documents."""
    return jaccard_join(read_table(spark, data_dir, "documents"), CLOSE_COPIES)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from the documents."""
    cleaned = remove_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a training mix 1.5 times the corpus size."""
    doc_sizes = _compute_doc_sizes(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return MIXER.apply(doc_sizes, _plan_mix(doc_sizes)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


@scoped
def mixed_documents(docs: DataFrame) -> DataFrame:
    """Build the mix described by :func:`source_mix`, with one row per sampled copy."""
    row = struct(*map(named, docs.columns)).alias("row")
    sized_docs = docs.select(
        row, "doc_id", "source", word_count(col("text")).alias("size")
    )
    return mixing.repeat_rows(
        MIXER.apply(sized_docs, _plan_mix(_compute_doc_sizes(docs)))
    ).select("row.*")


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )


def _plan_mix(doc_sizes: DataFrame) -> DataFrame:
    weighted = mixing.with_cyclic_weights(
        mixing.source_sizes(doc_sizes), SOURCE_WEIGHTS
    )
    return MIXER.fit(
        doc_sizes, mixing.allocate_targets(weighted, MIX_SCALE, MIXER.max_copies)
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing navigation, ads, comments and markup."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_block_classifier(pages))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality; ``held_out`` marks the 20% test set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = train_quality_model(docs, data_dir).score(docs, keep_text=False)
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on ``docs`` and the labels in ``data_dir``, holding out 20%."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the quality rules, using its source as the host."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each page's URL is allowed by ``URL_RULES``, falling back to mined rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = judge_urls(pages, create_local_table(spark, URL_RULES, RULE_SCHEMA))
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "association")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
