"""Toxicity scores from a linear model trained online.

The features are hashed words, word pairs and skip-grams (pairs with one word between).
FTRL-proximal gives every coordinate its own learning rate, and its L1 term leaves most
weights at zero, so the model is small enough to go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm import words
from offerlake.llm.words import NOT_ALPHANUMERIC, Words, slices, split_words

FEATURE_BITS = 24
#: Labelled texts that the model learns from, on average; a larger labelled set is sampled by a hash.
TRAINING_ROWS = 12_000
_PAIR, _SKIP = np.uint64(0x8EBC6AF09C88C6E3), np.uint64(0x589965CC75374CC3)


@dataclass(frozen=True)
class Ftrl:
    """Settings of FTRL-proximal: learning rate alpha / (beta + sqrt(sum of squared gradients)), L1 and L2 terms."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.1
    passes: int = 5


def features(text: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, and the number of the text that has each."""
    h = text.hashes
    owner = np.repeat(np.arange(len(text.offsets) - 1), text.counts())
    pairs, skips = words.mixed(h[:-1] * _PAIR + h[1:]), words.mixed(h[:-2] * _SKIP + h[2:])
    same_pair, same_skip = owner[:-1] == owner[1:], owner[:-2] == owner[2:]
    numbers = np.concatenate([h, pairs[same_pair], skips[same_skip]]) >> np.uint64(64 - FEATURE_BITS)
    return numbers.astype(np.int64), np.concatenate([owner, owner[:-1][same_pair], owner[:-2][same_skip]])


def _feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 1, 1 << 20):
            numbers, owner = features(split_words(part.column(1), lower=True, separators=NOT_ALPHANUMERIC))
            own = np.unique((owner << FEATURE_BITS) | numbers)
            edges = np.searchsorted(own >> FEATURE_BITS, np.arange(1, len(part)))
            own = (own & ((1 << FEATURE_BITS) - 1)).astype("<u4")
            packed = pa.array([x.tobytes() for x in np.split(own, edges)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), packed], names=["order", "label", "features"])


def _train(settings: Ftrl):
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (label, np.frombuffer(own, "<u4"))
            for batch in batches
            for label, own in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)
        ]
        # The last coordinate is the intercept; it is present in every text and free of the L1 term.
        size = (1 << FEATURE_BITS) + 1
        z, n = np.zeros(size, np.float32), np.zeros(size, np.float32)
        bias = np.array([size - 1], np.int64)

        def weights(at: np.ndarray, squares: np.ndarray) -> np.ndarray:
            l1 = np.where(at == size - 1, 0, settings.l1)
            shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
            return -shrunk / ((settings.beta + np.sqrt(squares)) / settings.alpha + settings.l2)

        for _ in range(settings.passes):
            for label, own in rows:
                at = np.concatenate([own.astype(np.int64), bias])
                squares = n[at]
                w = weights(at, squares)
                gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
                more = squares + gradient * gradient
                z[at] += gradient - (np.sqrt(more) - np.sqrt(squares)) / settings.alpha * w
                n[at] = more
        at = np.union1d(np.flatnonzero(np.abs(z) > settings.l1), bias)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights(at, n[at]).astype(float))], names=["feature", "weight"])

    return over


def train(labelled: DataFrame, settings: Ftrl = Ftrl(), rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Features and weights of a model that tells label 1 from label 0.

    labelled has doc_id, text and label; rows with a null label are left out, null texts
    are empty ones. About `rows` of them, chosen by a hash of doc_id, are learnt in the
    order of that hash by one task. Without labelled rows every score is one half.
    """
    labelled = labelled.where("label is not null").select(
        F.xxhash64("doc_id").alias("order"), F.col("text"), F.col("label").cast("int").alias("label")
    )
    share = min(1.0, rows / max(1, labelled.count()))
    chosen = labelled.where(F.pmod("order", F.lit(1_000_003)) < share * 1_000_003)
    packed = chosen.mapInArrow(_feature_lists, "order long, label int, features binary")
    model = packed.repartition(1).sortWithinPartitions("order", "features").mapInArrow(_train(settings), "feature long, weight double")
    model = model.toArrow()
    return model["feature"].to_numpy(), model["weight"].to_numpy()


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and score, the probability of label 1, of every text.

    A feature counts once per text. Null and empty texts have the score of the intercept;
    repeated rows and null doc_ids keep a row each; other columns are ignored.
    """
    at, weights = model
    bias, at, weights = float(weights[-1]) if len(at) else 0.0, at[:-1], weights[:-1]
    sent = docs.sparkSession.sparkContext.broadcast((at, weights))

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, weights = sent.value
        weighted = np.zeros(1 << FEATURE_BITS, bool)
        weighted[at] = True
        for batch in batches:
            for part in slices(batch, 1, 1 << 20):
                numbers, owner = features(split_words(part.column(1), lower=True, separators=NOT_ALPHANUMERIC))
                hit = weighted[numbers]
                own = np.unique((owner[hit] << FEATURE_BITS) | numbers[hit])
                found = weights[np.searchsorted(at, own & ((1 << FEATURE_BITS) - 1))] if len(own) else np.zeros(0)
                sums = bias + np.bincount(own >> FEATURE_BITS, found, len(part))
                scores = 1 / (1 + np.exp(-np.clip(sums, -500, 500)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], names=["doc_id", "score"])

    key = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(over, f"doc_id {key}, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a third of all, by checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
