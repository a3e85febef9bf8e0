"""Quality classifier: logistic regression on hashed word n-grams, learned online.

Training reads the labelled sample one document at a time and updates the weights by
follow-the-regularised-leader steps: each weight has its own step size, and the L1 term
keeps the weights of uninformative n-grams at zero.  A score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.llm.batches import add_columns
from rostersync.llm.features import labelled_sample, ngram_ids, tokens


class FollowTheLeader:
    """Per-coordinate FTRL-proximal logistic regression; the last weight is the bias."""

    def __init__(self, bits: int, rate: float = 0.3, l1: float = 3.0, l2: float = 1.0):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z = np.zeros((1 << bits) + 1)
        self.n = np.zeros((1 << bits) + 1)

    def weights(self, ids: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[ids], self.n[ids]
        return np.where(np.abs(z) <= self.l1, 0.0,
                        (np.sign(z) * self.l1 - z) / ((1.0 + np.sqrt(n)) / self.rate + self.l2))

    def learn(self, ids: np.ndarray, label: int) -> None:
        ids = np.append(ids, len(self.z) - 1)
        self.step(ids, sigmoid(self.weights(ids).sum()) - label)

    def step(self, ids: np.ndarray, g: float) -> None:
        """Move the weights ``ids`` against their common gradient ``g``."""
        w = self.weights(ids)
        step = (np.sqrt(self.n[ids] + g * g) - np.sqrt(self.n[ids])) / self.rate
        self.z[ids] += g - step * w
        self.n[ids] += g * g


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def fit(rows: Iterable[tuple[bytes, int]], bits: int) -> np.ndarray:
    model = FollowTheLeader(bits)
    for text, label in rows:
        model.learn(ngram_ids(tokens(text), bits), label)
    return model.weights(slice(None)).astype(np.float32)


def train_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 20_000,
    passes: int = 3, bits: int = 20,
) -> np.ndarray:
    """Weights learned from a sample of at most ``max_rows`` labelled documents.

    One task streams the sample, so its memory holds the weights and one batch.  Without
    any labelled text all weights are 0 and every score is 0.5.
    """
    sample = labelled_sample(docs, labels, label, max_rows)
    rounds = sample.select("*", F.explode(F.sequence(F.lit(1), F.lit(passes))).alias("round"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((t, y) for b in batches
                for t, y in zip(b.column("text").to_pylist(), b.column("label").to_pylist()))
        yield pa.RecordBatch.from_pydict({"weights": [fit(rows, bits).tobytes()]})

    ordered = rounds.repartition(1).sortWithinPartitions("round", "order", "text")
    row = ordered.mapInArrow(learn, "weights binary").first()
    return np.frombuffer(row[0], np.float32) if row else np.zeros((1 << bits) + 1, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of good quality.

    Null and empty texts get the score of the bias alone.  An empty table stays empty.
    """
    bits = (len(weights) - 1).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def make(batch: dict[str, list]) -> dict[str, list]:
        w = shared.value
        return {"score": [sigmoid(float(w[ngram_ids(tokens(t or b""), bits)].sum() + w[-1]))
                          for t in batch["text"]]}

    return add_columns(docs, {"text": text}, make, "score double")
