"""Exact top-k search by inner product with MaxScore.

Vectors are read as sparse documents: every dimension is a term, and its postings are the
quantised components. For each query, the terms with the smallest score bounds whose sum
stays below the k-th best score so far are non-essential: no vector can enter the result
by them alone. Only the essential postings are traversed for all vectors of a shard; the other
terms are probed where partial score and remaining bounds can still compete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlake.llm.tables import stored
from offerlake.sources import lake

#: Queries that are sent to the shards at once, and how many of them have their terms ordered together.
QUERY_BLOCK, TOGETHER = 16_384, 1024
#: Vectors of a shard that are scored together; the first few only set the thresholds.
FIRST, MORE = 128, 4096


def quantised(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component as longs; null if the vector is or holds null or a non-finite value."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(F.forall(vector, lambda x: F.coalesce(finite(x), F.lit(False))), whole)


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of int64, shorter ones filled up with zeros."""
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    lengths = np.diff(offsets)
    rows = np.zeros((len(column), max(width or 0, int(lengths.max(initial=0)))), np.int64)
    row = np.repeat(np.arange(len(column)), lengths)
    rows[row, np.arange(offsets[0], offsets[-1]) - np.repeat(offsets[:-1], lengths)] = values[offsets[0] : offsets[-1]]
    return rows


def _number_type(queries: np.ndarray, vectors: np.ndarray) -> type:
    """The fastest type in which all inner products are exact."""
    largest = [float(np.abs(x.astype(np.float64)).max(initial=0)) for x in (queries, vectors)]
    bound = largest[0] * largest[1] * max(1, vectors.shape[1])
    return np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64


class Shard:
    """The best k vectors seen so far for each of a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.k = ids, queries, k
        self.query = np.zeros(0, np.int64)
        self.vector, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.threshold = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score vectors against all queries and keep what is among the best."""
        queries = self.queries
        if vectors.shape[1] > queries.shape[1]:
            queries = np.pad(queries, ((0, 0), (0, vectors.shape[1] - queries.shape[1])))
        number = _number_type(queries, vectors)
        # A row per term: its postings.
        postings, found = np.ascontiguousarray(vectors.T.astype(number)), []
        high, low = np.maximum(postings.max(axis=1), 0), np.minimum(postings.min(axis=1), 0)
        for at in range(0, len(queries), TOGETHER):
            block = queries[at : at + TOGETHER].astype(number)
            threshold = self.threshold[at : at + TOGETHER]
            bounds = np.maximum(block * high, block * low)
            order = np.argsort(bounds, axis=1)
            sums = np.cumsum(np.take_along_axis(bounds, order, axis=1), axis=1)
            skipped = (sums < threshold[:, None]).sum(axis=1)  # the terms with the smallest bounds
            for i, terms in enumerate(order):
                optional, essential = terms[: skipped[i]], terms[skipped[i] :]
                score = block[i, essential] @ postings[essential]
                able = np.arange(len(ids))
                if len(optional):
                    able = np.flatnonzero(score >= threshold[i] - sums[i, skipped[i] - 1])
                    score = score[able] + block[i, optional] @ postings[np.ix_(optional, able)]
                keep = (score >= threshold[i]) & (ids[able] != self.ids[at + i])
                able, score = able[keep], score[keep]
                found.append((np.full(len(able), at + i), ids[able], score.astype(np.int64)))
        query, vector, score = (
            np.concatenate([mine, *new])
            for mine, new in zip((self.query, self.vector, self.score), zip(*found, strict=True), strict=True)
        )
        order = np.lexsort((vector, -score, query))
        query, vector, score = query[order], vector[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.k
        self.query, self.vector, self.score = query[best], vector[best], score[best]
        last = rank[best] == self.k - 1
        self.threshold[self.query[last]] = self.score[last]


def _search(ids: np.ndarray, queries: np.ndarray, k: int):
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(ids, queries, k)
        seen = 0
        for batch in batches:
            at = 0
            while at < len(batch):
                part = batch.slice(at, FIRST if not seen else MORE)
                shard.add(part.column(0).to_numpy(), _matrix(part.column(1), queries.shape[1]))
                at, seen = at + len(part), seen + len(part)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[shard.query]), pa.array(shard.vector), pa.array(shard.score)],
            names=["query_id", "vec_id", "score"],
        )

    return over


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, block: int = QUERY_BLOCK) -> DataFrame:
    """The k vectors with the highest inner product for each query.

    Both tables have vec_id (long, not null) and vector (array of long; see quantised).
    Rows with a null vector take no part, shorter vectors count as filled up with zeros,
    and a query is never matched with rows of its own vec_id. Ties go to the smaller
    vec_id; repeated rows appear repeatedly. Scores are exact while they fit 64 bits.
    Returns query_id, rank (int from 1), vec_id and score; a query without candidates,
    or an empty table, gives no rows.

    Queries go to all shards in blocks of a fixed size, one job each; a shard returns at
    most k rows per query, and these are merged.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("vector is not null").select("vec_id", "vector")
    queries = stored(
        queries.where("vector is not null").select("vec_id", "vector", F.xxhash64("vec_id").alias("hash")), "topk-queries"
    )
    blocks = max(1, -(-queries.count() // (block // 2)))  # half full on average, so that none is much too large
    path = f"{lake.run_folder(spark, 'topk')}/best"
    schema = "query_id long, vec_id long, score long"
    for number in range(blocks):
        part = queries.where(F.pmod("hash", F.lit(blocks)) == number).select("vec_id", "vector").toArrow()
        part = part.combine_chunks().to_batches()
        if not part:
            continue
        ids, matrix = part[0].column(0).to_numpy(), _matrix(part[0].column(1))
        ids, distinct = np.unique(ids, return_index=True)
        vectors.mapInArrow(_search(ids, matrix[distinct], k), schema).write.mode("append").parquet(path)
    best = lake.read_table(spark, path, spark.createDataFrame([], schema).schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
