"""A quality classifier trained on trusted documents and the unlabelled corpus, with no negative examples.

Texts are read once to build a table of style features (``text_features``) and hashed words (``word_odds``).
Training and scoring both use that table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from starsift.llm import arrays
from starsift.llm.batches import map_batches
from starsift.llm.documents import text_or_empty
from starsift.llm.pu_learning import (
    LinearModel,
    TrainingConfig,
    fit_positive_unlabelled,
)
from starsift.llm.tables import load_record, save_record, store
from starsift.llm.text_features import N_FEATURES, extract_style_features
from starsift.llm.word_odds import N_WORD_FEATURES, WordOdds, hash_word_buckets
from starsift.operators.skew import skew_join
from starsift.workspace import get_cached_row_count, scratch_scope


@dataclass(frozen=True)
class QualityModel:
    """A fixed-size model: word odds (``words``) and a ``linear`` model over the word and style features."""

    words: WordOdds
    linear: LinearModel

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        save_record(spark, {"ratios": self.words.ratios, **asdict(self.linear)}, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Read a saved model."""
        record = load_record(spark, path)
        return cls(
            WordOdds(np.float32(record.ratios)),
            LinearModel(tuple(record.weights), record.bias, record.prior),
        )


def classify_quality(
    docs: DataFrame, trusted: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return ``(doc_id, score)`` for each row: the probability that it is as good as the documents listed in ``trusted``.

    Scores depend only on the text, so identical texts and duplicate rows get the same score; every row counts in
    training. Null texts are treated as empty, and texts are never truncated. Rows with null ids are scored but
    never trusted, and duplicate or unknown trusted ids have no effect. With no trusted documents, every score is
    0.5. Other columns are ignored, and empty input returns no rows.
    """
    features_df = store(extract_document_features(docs))
    return score_quality(features_df, train_quality_model(features_df, trusted, config))


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, features, words)`` for each row."""

    def extract_features(batch: pa.RecordBatch) -> Iterator[dict]:
        style_features = arrays.to_list_array(extract_style_features(batch["text"]))
        yield {
            "doc_id": batch["doc_id"],
            "features": style_features,
            "words": hash_word_buckets(batch["text"]),
        }

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_batches(
        texts, extract_features, "doc_id long, features array<float>, words binary"
    )


def train_quality_model(
    features_df: DataFrame,
    trusted: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    max_vouching: int = 100_000,
) -> QualityModel:
    """Fit a model to materialized ``extract_document_features`` output, with the ``trusted`` ids as known positives.

    Word odds compare all rows with a hash-based sample of at most about ``max_vouching`` trusted rows.
    The sampled ids are broadcast to avoid shuffling the words. The linear model uses every trusted row.
    """

    def to_labelled(joined: DataFrame) -> DataFrame:
        return joined.drop("doc_id").fillna({"is_trusted": False})

    with scratch_scope(features_df.sparkSession):
        trusted_ids = store(
            trusted.selectExpr(
                "bigint(doc_id) AS doc_id", "true AS is_trusted"
            ).distinct()
        )
        sampled_ids = trusted_ids.where(
            f"pmod(xxhash64(doc_id), {get_cached_row_count(trusted_ids) // max_vouching + 1}) = 0"
        )
        word_odds = WordOdds.count(
            to_labelled(features_df.join(broadcast(sampled_ids), "doc_id", "left"))
        )
        examples = store(
            to_labelled(
                skew_join(
                    store(word_odds.added_to(features_df)),
                    trusted_ids,
                    "doc_id",
                    "left",
                )
            )
        )
        return QualityModel(
            word_odds,
            fit_positive_unlabelled(examples, N_FEATURES + N_WORD_FEATURES, config),
        )


def score_quality(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for ``extract_document_features`` output, which may come from a different corpus."""
    return model.words.added_to(features_df).select(
        "doc_id", model.linear.probability("features").alias("score")
    )
