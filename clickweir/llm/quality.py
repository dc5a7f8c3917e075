"""Document quality classifier: mean-pooled random-indexing word vectors, scored by a calibrated neural network."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.llm.arrays import to_list_array, map_batches, iter_text_slices
from clickweir.llm.columns import to_valid_utf8
from clickweir.llm.network import Network, fit_network
from clickweir.llm.random_indexing import DIMENSIONS, learn_context_vectors, mean_pool

MAX_TRAINING_ROWS = 20_000
ACCEPT_THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier, about 4 MB regardless of corpus size. ``network`` is None if there was no training data."""

    context_vectors: np.ndarray
    network: Network | None

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full ``text`` is of good quality. The score depends only on the text.

        Text that is null or has no words scores 0. If the model has no network, all other text is assumed to be good
        and scores 1.
        """
        return map_batches(to_valid_utf8(text), self._scores, "double")

    def keep_good(
        self, docs: DataFrame, threshold: float = ACCEPT_THRESHOLD
    ) -> DataFrame:
        """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
        return docs.filter(self.score() >= threshold)

    def _scores(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            features, n_words = mean_pool(texts, self.context_vectors)
            yield pa.array(
                np.where(
                    n_words > 0,
                    self.network.probabilities(features) if self.network else 1.0,
                    0.0,
                )
            )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit word vectors on all ``docs``, and train the network on at most ``max_training_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null or invalid labels, documents with conflicting
    labels and documents without words are excluded, and repeated rows are deduplicated. Sampling uses a hash of the
    id, so training is deterministic.
    """
    context_vectors = learn_context_vectors(docs)

    def extract_features(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield to_list_array(
                mean_pool(texts, context_vectors)[0].ravel(),
                np.arange(len(texts) + 1) * DIMENSIONS,
            )

    sampling_key = F.xxhash64("doc_id")
    sampled_labels = (
        labels.select("doc_id", F.col("quality").cast("double"))
        .filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(sampling_key)
        .limit(max_training_rows)
    )
    examples = (
        docs.select("doc_id", to_valid_utf8().alias("text"))
        .filter(F.col("text").rlike(r"\S"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "quality",
            map_batches(F.col("text"), extract_features, "array<double>").alias(
                "features"
            ),
        )
        .distinct()
        .orderBy(sampling_key, "features")
        .limit(max_training_rows)
        .toArrow()
    )
    if not examples.num_rows:
        return QualityModel(context_vectors, None)
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, DIMENSIONS)
    )
    return QualityModel(
        context_vectors, fit_network(features, examples["quality"].to_numpy())
    )
