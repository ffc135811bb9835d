"""Score document quality with a classifier trained on labelled examples.

Word vectors are learned from the full corpus without labels. Each document is represented by
pooling its word vectors, and a small neural network maps the pooled features to a probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tablewright.functions.columns import named
from tablewright.functions.draws import DEFAULT_SEED, ticket
from tablewright.llm.batches import list_array, with_computed_columns
from tablewright.llm.quality.network import Network, fit_network
from tablewright.llm.quality.word_vectors import POOLED_WIDTH, fit_word_vectors, pool


@dataclass(frozen=True)
class QualityModel:
    """Trained word vectors and classifier, about 9 MB regardless of corpus size."""

    vectors: np.ndarray
    network: Network

    def score(
        self, docs: DataFrame, *, keep_text: bool = True, text: str = "text"
    ) -> DataFrame:
        """Add a ``score`` column with the probability of label 1, based only on the full text.

        Preserves all rows and requires no shuffle. Identical texts get identical scores. Null,
        empty and blank texts are all scored as a zero feature vector.
        """
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(self.vectors)
        network = self.network

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            return [network.probabilities(pool(texts, broadcast_vectors.value))]

        return with_computed_columns(
            docs, text, score_batch, "score double", consume=not keep_text
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    *,
    seed: int = DEFAULT_SEED,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit word vectors on all ``docs`` and train the network on up to ``max_examples`` of them.

    ``labels`` contains the join key and a ``label`` of 0 or 1. Rows with any other label or no
    matching document are ignored. Training examples are sampled by a hash of the key and
    deduplicated by key, keeping the lowest label and a deterministically chosen text. If there
    are no labels, every score is 0.5.
    """
    texts = docs.select(named(key), named(text)).toDF("key", "text")
    typed_labels = labels.select(named(key), named(label).cast("int")).toDF(
        "key", "label"
    )
    sampled_labels = (
        typed_labels.filter(col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.min("label").alias("label"))
        .join(texts, "key", "left_semi")
        .orderBy(ticket(col("key"), "quality examples", seed))
        .limit(max_examples)
    )
    vectors = fit_word_vectors(texts)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool_batch(batch: pa.Array) -> list[pa.Array]:
        return [
            list_array(
                pool(batch, broadcast_vectors.value).ravel(),
                [POOLED_WIDTH] * len(batch),
            )
        ]

    labelled = texts.join(broadcast(sampled_labels), "key")
    pooled = with_computed_columns(
        labelled, "text", pool_batch, "pool array<float>", consume=True
    )
    examples = pooled.groupBy("key", "label").agg(F.min("pool").alias("pool")).toArrow()
    examples = examples.sort_by("key")
    broadcast_vectors.unpersist()
    features = (
        examples["pool"].combine_chunks().flatten().to_numpy().reshape(-1, POOLED_WIDTH)
    )
    return QualityModel(
        vectors, fit_network(features, examples["label"].to_numpy(), seed)
    )
