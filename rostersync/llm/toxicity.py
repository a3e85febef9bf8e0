"""Toxicity classifier that doesn't react to who is talked about.

Logistic regression on the words of a text and their beginnings, with a counterfactual term: wherever a
labelled sentence names a group, the name is swapped for that of another group of the
same kind (all of them in turn), and the squared change of the sentence's score is added to the loss.  Names
of groups thus lose the weight that biased labels would give them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.llm.batches import add_columns
from rostersync.llm.features import labelled_sample, stem_ids, tokens
from rostersync.llm.quality_classifier import FollowTheLeader, sigmoid

# Terms that name a group; the terms of a row can stand for each other.
IDENTITY_TERMS = [
    "women men girls boys",
    "woman man girl boy",
    "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist",
    "black white asian latino arab",
    "gay lesbian straight bisexual transgender",
    "immigrants refugees natives foreigners",
    "african european american mexican chinese indian",
    "deaf blind disabled",
]
_GROUPS = [row.encode().split() for row in IDENTITY_TERMS]
_PLACES = {t: (g, i) for g in _GROUPS for i, t in enumerate(g)}
_SENTENCE = re.compile(rb"[.!?\n]+")


def swapped(word: bytes, turn: int) -> bytes:
    """Another term of the word's row, a different one each turn until all have come; other words stay."""
    if word not in _PLACES:
        return word
    group, i = _PLACES[word]
    return group[(i + 1 + turn % (len(group) - 1)) % len(group)]


def counterfactuals(text: bytes, bits: int, turn: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each sentence that names a group: ids only it has, and ids only its swap has."""
    out = []
    for sentence in _SENTENCE.split(text):
        words = tokens(sentence)
        if any(w in _PLACES for w in words):
            a = stem_ids(words, bits)
            b = stem_ids([swapped(w, turn + len(out)) for w in words], bits)
            out.append((np.setdiff1d(a, b), np.setdiff1d(b, a)))
    return out


class FairLogistic(FollowTheLeader):
    """Logistic regression that pays for score changes under swapped identity terms."""

    def __init__(self, bits: int, swap_penalty: float):
        super().__init__(bits, rate=1.0, l1=5.0)
        self.bits, self.swap_penalty, self.turn = bits, swap_penalty, 0

    def learn_text(self, text: bytes, label: int) -> None:
        self.learn(stem_ids(tokens(text), self.bits), label)
        for mine, other in counterfactuals(text, self.bits, self.turn) if self.swap_penalty else ():
            self.turn += 1
            change = self.weights(mine).sum() - self.weights(other).sum()
            gradient = 2 * self.swap_penalty * float(np.clip(change, -1, 1))
            self.step(mine, gradient)
            self.step(other, -gradient)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 20_000,
    passes: int = 3, bits: int = 20, swap_penalty: float = 1.0,
) -> np.ndarray:
    """Weights learned from a sample of at most ``max_rows`` labelled documents.

    One task streams the sample.  Without any labelled text every score is 0.5.
    """
    sample = labelled_sample(docs, labels, label, max_rows)
    rounds = sample.select("*", F.explode(F.sequence(F.lit(1), F.lit(passes))).alias("round"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = FairLogistic(bits, swap_penalty)
        for b in batches:
            for text, y in zip(b.column("text").to_pylist(), b.column("label").to_pylist()):
                model.learn_text(text, y)
        yield pa.RecordBatch.from_pydict({"weights": [model.weights(slice(None)).astype(np.float32).tobytes()]})

    ordered = rounds.repartition(1).sortWithinPartitions("round", "order", "text")
    row = ordered.mapInArrow(learn, "weights binary").first()
    return np.frombuffer(row[0], np.float32) if row else np.zeros((1 << bits) + 1, np.float32)


def score_toxicity(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic.

    Null and empty texts get the score of the bias alone.  An empty table stays empty.
    """
    bits = (len(weights) - 1).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def make(batch: dict[str, list]) -> dict[str, list]:
        w = shared.value
        return {"score": [sigmoid(float(w[stem_ids(tokens(t or b""), bits)].sum() + w[-1]))
                          for t in batch["text"]]}

    return add_columns(docs, {"text": text}, make, "score double")
