"""The language of a text, by binary classifiers that each predict one bit of a language's codeword.

The codewords of any two languages differ in several bits, so a few wrong bits still leave the
right codeword the nearest. The classifiers are logistic regressions over the three-byte groups
around each letter, trained together in one pass over the same texts. Decoding weighs each bit
by how sure its classifier is: the codeword with the smallest summed logistic loss wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.words import slices

FEATURE_BITS = 16
#: Labelled texts that the model learns from per language, on average; a larger set is sampled by a hash.
TRAINING_ROWS = 2_000
PASSES, RATE = 4, 0.5
#: The answer for texts without a letter.
UNDETERMINED = "und"

_SPREAD = np.uint32(2654435761)
_ASCII_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_LETTER = _ASCII_LETTER | (np.arange(256) >= 128)
#: Small letters for A-Z, a space for other ASCII characters that are no letters.
_FOLDED = np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint32) * _LETTER + 32 * ~_LETTER


@dataclass(frozen=True)
class Model:
    """Languages, their codewords (a row of -1 and 1 each) and a column of weights per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def codewords(count: int) -> np.ndarray:
    """A codeword per language, as a row of -1 and 1.

    Up to five languages get every way to split them in two. More get the best of some
    seeded random codes, by the smallest distance between two rows.
    """
    if count <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(0, count - 1)) if -1 in rest]
        return np.array(splits or [(1,) * count], np.int8).T
    random = np.random.default_rng(count)
    drawn = [random.choice(np.array([-1, 1], np.int8), (count, 8 + 8 * count.bit_length())) for _ in range(32)]

    def least_distance(codes: np.ndarray) -> int:
        alike = codes.astype(np.int32) @ codes.T.astype(np.int32)
        return int((codes.shape[1] - alike[~np.eye(count, dtype=bool)].max()) // 2)

    return max(drawn, key=least_distance)


def letter_groups(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each letter its feature number and its text's number; whether each text has a letter.

    A feature is the letter's byte with the bytes before and after it. A null text has none.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    folded = np.full(len(data) + 2, 32, np.uint32)
    folded[1:-1] = _FOLDED[data]
    at = np.flatnonzero(_LETTER[data])
    owner = np.searchsorted(offsets, at, side="right") - 1
    before = np.where(at == offsets[owner], 32, folded[at])
    after = np.where(at + 1 == offsets[owner + 1], 32, folded[at + 2])
    numbers = ((before << np.uint32(16)) | (folded[at + 1] << np.uint32(8)) | after) * _SPREAD >> np.uint32(32 - FEATURE_BITS)
    has = np.bincount(owner[_ASCII_LETTER[data[at]]], minlength=len(texts)) > 0
    for i in np.setdiff1d(owner, np.flatnonzero(has)):  # bytes beyond ASCII may be signs
        has[i] = any(c.isalpha() for c in texts[int(i)].as_py().decode())
    return numbers, owner, has


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 1, 1 << 20):
            numbers, owner, has = letter_groups(part.column(1))
            own, counts = np.unique((owner << FEATURE_BITS) | numbers, return_counts=True)
            edges = np.searchsorted(own >> FEATURE_BITS, np.arange(1, len(part)))
            own = (own & ((1 << FEATURE_BITS) - 1)).astype("<u4")
            packed = [pa.array([x.tobytes() for x in np.split(y, edges)], pa.binary()) for y in (own, counts.astype("<f4"))]
            columns = [part.column(0), part.column(2), *packed]
            table = pa.RecordBatch.from_arrays(columns, names=["order", "language", "features", "counts"])
            yield table.filter(pa.array(has))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns[1:]), strict=True)]
    languages = sorted({language for language, _, _ in rows})
    codes = codewords(len(languages)) if languages else np.zeros((0, 1), np.int8)
    targets = dict(zip(languages, (codes > 0).astype(np.float32), strict=True))
    weights = np.zeros((1 << FEATURE_BITS, codes.shape[1]), np.float32)
    squares = np.full_like(weights, 1e-6)
    for _ in range(PASSES):
        for language, features, counts in rows:
            at, counts = np.frombuffer(features, "<u4"), np.frombuffer(counts, "<f4")
            counts = counts / np.sqrt(counts.sum())
            margins = np.clip(counts @ weights[at], -30, 30)
            gradient = np.outer(counts, 1 / (1 + np.exp(-margins)) - targets[language])
            squares[at] += gradient * gradient
            weights[at] -= RATE * gradient / np.sqrt(squares[at])
    yield pa.RecordBatch.from_pydict({"languages": pa.array([languages], pa.list_(pa.string())), "weights": [weights.tobytes()]})


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """A model of the languages in labelled, which has doc_id, text and lang.

    Rows with a null lang or without a letter are left out. About `rows` texts per language,
    chosen by a hash of doc_id, are learnt in the order of that hash by one task. One count
    per language goes to the driver.
    """
    labelled = labelled.where("lang is not null").select(F.xxhash64("doc_id").alias("order"), "text", "lang")
    shares = {lang: min(1.0, rows / count) for lang, count in labelled.groupBy("lang").count().collect()}
    if any(share < 1 for share in shares.values()):
        share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
        labelled = labelled.where(F.pmod("order", F.lit(1_000_003)) < share * 1_000_003)
    packed = labelled.mapInArrow(_feature_counts, "order long, language string, features binary, counts binary")
    trained = packed.repartition(1).sortWithinPartitions("order", "language", "features")
    for row in trained.mapInArrow(_train, "languages array<string>, weights binary").collect():
        if row["languages"]:
            codes = codewords(len(row["languages"]))
            return Model(row["languages"], codes, np.frombuffer(row["weights"], np.float32).reshape(-1, codes.shape[1]))
    return Model([], np.zeros((0, 1), np.int8), np.zeros((1 << FEATURE_BITS, 1), np.float32))


def identify(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, lang_pred, score and ambiguous of every text.

    score is the winning language's share of the likelihood. ambiguous marks texts whose
    second language is at least half as likely as the first. Null texts and texts without
    a letter are 'und' with score 0; so is every text if no language was learnt. Repeated
    rows and null doc_ids keep a row each; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        columns = np.ascontiguousarray(model.weights.T)
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for part in slices(batch, 1, 1 << 20):
                numbers, owner, has = letter_groups(part.column(1))
                length = np.sqrt(np.maximum(1, np.bincount(owner, minlength=len(part))))
                margins = np.stack([np.bincount(owner, column[numbers], len(part)) / length for column in columns])
                losses = np.array([np.logaddexp(0, -code[:, None] * margins).sum(axis=0) for code in model.codes])
                losses = np.vstack([losses.reshape(-1, len(part)), np.full(len(part), np.inf)])
                best = np.where(has, losses.argmin(axis=0), len(names) - 1)
                least = losses.min(axis=0)
                known = has & np.isfinite(least)
                best[~known] = len(names) - 1
                likely = np.exp(np.where(known, least, 0) - losses)  # against the best one
                second = np.sort(likely, axis=0)[-2] if len(likely) > 1 else np.zeros(len(part))
                score = np.where(known, 1 / np.maximum(1, likely.sum(axis=0)), 0.0)
                columns_out = [part.column(0), pa.array(names[best], pa.string()), pa.array(score), pa.array(known & (second >= 0.5))]
                yield pa.RecordBatch.from_arrays(columns_out, names=["doc_id", "lang_pred", "score", "ambiguous"])

    key = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(over, f"doc_id {key}, lang_pred string, score double, ambiguous boolean")
