"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

The join orders the shingles of every document from rare to common. Two sets that are
similar enough share one of the first few shingles of this order, so only this prefix is
joined. A shingle that no other document has cannot join at all, and a document in which
such shingles fill the whole prefix is out. Length, positional and suffix filters drop
most of the other pairs before their sets are compared.

Copies with the same set of shingles count as one set throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from offerlake.llm.components import connected_components, in_blocks
from offerlake.llm.tables import stored
from offerlake.llm.words import Words, mixed, ranges, slices, split_words

SHINGLE = 5
#: Two sets link when 100 * shared >= PERCENT * union.
PERCENT = 80
#: Documents per bucket of shingles, and shingles per block of sets that are compared in one task.
BUCKET_ROWS, BLOCK_SHINGLES = 2500, 2_000_000
#: Ranges of the hash space that the suffix filter counts shingles in.
PARTS = 32

LOW = np.uint64(40)
LOW_MASK = np.uint64((1 << 40) - 1)


def _pack(keys: np.ndarray) -> bytes:
    """The low five bytes of each key."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return wide.view("<u8").reshape(-1)


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text and their texts' numbers; the sizes and digests of the sets.

    A text of fewer words than a shingle has its whole sequence as one; one without words
    has an empty set with digest 0.
    """
    shingles, first = words.runs(SHINGLE)
    owner = np.searchsorted(words.offsets, first, side="right") - 1
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = np.zeros(len(short), np.uint64)
    for i in range(SHINGLE - 1):
        has = counts[short] > i
        whole[has] = mixed(whole[has] + words.hashes[words.offsets[short[has]] + i])
    shingles, owner = np.concatenate([shingles, whole]), np.concatenate([owner, short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, owner = shingles[new], owner[new]
    sizes = np.bincount(owner, minlength=len(counts))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles + np.uint64(1)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    digests = np.where(sizes > 0, mixed(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)), 0)
    return shingles, owner, sizes, digests.astype(np.uint64)


def with_sets(docs: DataFrame, text: str) -> DataFrame:
    """docs with set_size and set_id, the size and digest of each row's shingle set."""
    at = docs.columns.index(text)

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at, 1 << 20):
                _, _, sizes, digests = shingle_sets(split_words(part.column(at), lower=True))
                added = [pa.array(sizes, pa.int64()), pa.array(digests.view(np.int64))]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names=[*part.schema.names, "set_size", "set_id"])

    added = [T.StructField("set_size", T.LongType()), T.StructField("set_id", T.LongType())]
    return docs.mapInArrow(over, T.StructType([*docs.schema.fields, *added]))


BUCKETS = pa.schema(
    {"slice": pa.int64(), "bucket": pa.int64(), "texts": pa.binary(), "keys": pa.binary(), "sets": pa.binary(), "sizes": pa.binary()}
)
SHARED = BUCKETS.append(pa.field("ranks", pa.binary()))


def _pack_texts(texts: np.ndarray) -> bytes:
    """Ascending numbers below 2**16."""
    return pa.compress(np.diff(texts, prepend=0).astype("<u2").tobytes(), codec="zstd", asbytes=True)


def _unpack_texts(packed: bytes, count: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(pa.decompress(packed, 2 * count, codec="zstd", asbytes=True), "<u2").astype(np.int64))


def _by_bucket(n_buckets: int):
    """The sets of a slice of texts, cut up by buckets of shingles.

    A row has the shingles' keys and the numbers of their texts in the slice. The first row
    also has the ids and sizes of all sets of the slice, and the number of its rows. A slice
    is named by its content in its order, so a repeated task names it alike.
    """

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0, 1 << 22):
                shingles, owner, sizes, digests = shingle_sets(split_words(part.column(0), lower=True))
                once = np.unique(digests, return_index=True)[1]
                once = np.sort(once[sizes[once] > 0])
                if not len(once):
                    continue
                number = np.full(len(sizes), -1)
                number[once] = np.arange(len(once))
                shingles, owner = shingles[number[owner] >= 0], number[owner][number[owner] >= 0]
                bucket = ((shingles >> LOW) % np.uint64(n_buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                bucket, owner, keys = bucket[order], owner[order], shingles[order]
                starts = np.flatnonzero(np.diff(bucket, prepend=-1))
                name = int.from_bytes(hashlib.blake2b(digests[once].tobytes(), digest_size=8).digest(), "little", signed=True)
                rows = [
                    {
                        "slice": name,
                        "bucket": int(bucket[a]),
                        "texts": _pack_texts(owner[a:b]),
                        "keys": _pack(keys[a:b]),
                        "sets": digests[once].tobytes() if a == 0 else None,
                        "sizes": np.append(sizes[once], len(starts)).astype("<u4").tobytes() if a == 0 else None,
                    }
                    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)], strict=True)
                ]
                yield pa.RecordBatch.from_pylist(rows, BUCKETS)

    return over


def _shared_shingles(table: pa.Table) -> pa.Table:
    """Of the shingles of a bucket those that occur again, with a rank by how often."""
    packed = table["keys"].to_pylist()
    ends = np.cumsum([len(x) // 5 for x in packed])
    keys = _unpack(b"".join(packed))
    order = np.argsort(keys)
    new = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    frequency = np.empty(len(keys), np.int32)
    frequency[order] = np.repeat(np.diff(new, append=len(keys)), np.diff(new, append=len(keys)))
    # Any order that all documents share is right, so the frequency's logarithm will do.
    ranks = np.minimum(255, 8 * np.log2(frequency)).astype(np.uint8)
    rows = []
    for row, start, end in zip(table.drop_columns(["keys"]).to_pylist(), [0, *ends.tolist()], ends.tolist(), strict=False):
        own = np.flatnonzero(frequency[start:end] > 1)
        texts = _unpack_texts(row["texts"], end - start)[own]
        own += start
        rows.append(row | {"texts": _pack_texts(texts), "keys": _pack(keys[own]), "ranks": ranks[own].tobytes()})
    return pa.Table.from_pylist(rows, SHARED)


def least_shared(size: np.ndarray | int) -> np.ndarray | int:
    """Shingles that a set must share with any set it links to."""
    return -(-PERCENT * size // 100)


def _candidates(table: pa.Table) -> pa.Table:
    """The sets of a slice that share enough shingles with others, with these from rare to common."""
    head = next((row for row in table.select(["sets", "sizes"]).to_pylist() if row["sets"]), None)
    sizes = np.frombuffer(head["sizes"], "<u4") if head else None
    if head is None or len(table) % sizes[-1]:  # slices of equal content have the same name
        raise RuntimeError("the texts came in another order when a lost task was repeated; write them to a table first")
    sets, keys, ranks, texts = np.frombuffer(head["sets"], "<i8"), [], [], []
    for row in table.select(["bucket", "keys", "ranks", "texts"]).to_pylist():
        keys.append(_unpack(row["keys"]) | (np.uint64(row["bucket"]) << LOW))
        ranks.append(np.frombuffer(row["ranks"], np.uint8))
        texts.append(_unpack_texts(row["texts"], len(ranks[-1])))
    keys, ranks, texts = np.concatenate(keys), np.concatenate(ranks), np.concatenate(texts)
    order = np.lexsort((keys, ranks, texts))
    keys, texts = keys[order], texts[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])
    keys, texts = keys[new], texts[new]
    counts = np.bincount(texts, minlength=len(sets))
    enough = counts >= least_shared(sizes[:-1].astype(np.int64))
    own = np.flatnonzero(enough)
    packed = [x.tobytes() for x in np.split(keys[enough[texts]], np.cumsum(counts[own])[:-1])][: len(own)]
    return pa.table(
        {"set_id": pa.array(sets[own]), "size": pa.array(sizes[own].astype(np.int64)), "shingles": pa.array(packed, pa.binary())}
    )


def _prefix(size: np.ndarray | int, shared: np.ndarray | int) -> np.ndarray | int:
    """How many shared shingles stand in the prefix, after those that no other set has."""
    return size - least_shared(size) + 1 - (size - shared)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [np.frombuffer(x, np.int64) for x in batch["shingles"].to_pylist()]
        own = [x[: _prefix(size, len(x))] for x, size in zip(packed, batch["size"].to_pylist(), strict=True)]
        ids = np.repeat(batch["set_id"].to_numpy(), [len(x) for x in own])
        keys = np.concatenate(own) if own else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids)], names=["shingle", "set_id"])


def _links(table: pa.Table) -> pa.Table:
    """Links between the sets of two blocks (or inside one), each pair verified at most once.

    Only links that connect what earlier ones have not are returned, so that a group of
    copies has fewer links than members.
    """
    ids, sizes = table["set_id"].to_numpy(), table["size"].to_numpy()
    crossing = table["i"][0].as_py() != table["j"][0].as_py()
    first_block = table["block"].to_numpy() == table["i"][0].as_py()
    packed = [np.frombuffer(x, "<u8") for x in table["shingles"].to_pylist()]
    lengths = np.array([len(x) for x in packed])
    distinct, all_shingles = np.unique(np.concatenate(packed), return_inverse=True)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    # Suffix filter: sets share at most the smaller count in each range of the hash space.
    owner = np.repeat(np.arange(len(ids)), lengths)
    in_range = np.bincount(owner * PARTS + all_shingles * PARTS // max(1, len(distinct)), minlength=len(ids) * PARTS)
    in_range = in_range.reshape(-1, PARTS)
    # The prefixes as an inverted index; a set meets those before it in the order of sizes.
    by_size = np.lexsort((ids, sizes))
    turn = np.empty(len(ids), np.int64)
    turn[by_size] = np.arange(len(ids))
    taken = _prefix(sizes, lengths)
    places = ranges(np.zeros(len(ids), np.int64), taken)
    member = np.repeat(np.arange(len(ids)), taken)
    shingle, left = all_shingles[starts[member] + places], lengths[member] - places
    postings = np.lexsort((turn[member], shingle))
    at = np.empty(len(postings), np.int64)
    at[postings] = np.arange(len(postings))
    first = np.searchsorted(shingle[postings], shingle)
    entries = np.cumsum(taken) - taken
    marked = np.zeros(len(distinct), bool)
    root = np.arange(len(ids))
    edges = []
    for x in by_size.tolist():
        own = all_shingles[starts[x] : ends[x]]
        mine = slice(entries[x], entries[x] + taken[x])
        earlier = at[mine] - first[mine]
        met = postings[ranges(first[mine], earlier)]
        others, once = np.unique(member[met], return_index=True)
        # Positional filter: what both sets have from their first common shingle on.
        most = np.minimum(left[met], np.repeat(left[mine], earlier))[once]
        if len(others):
            need = -(-PERCENT * (sizes[x] + sizes[others]) // (100 + PERCENT))
            keep = (sizes[others] >= least_shared(sizes[x])) & (most >= need)
            if crossing:
                keep &= first_block[others] != first_block[x]
            others, need = others[keep], need[keep]
            keep = np.minimum(in_range[x], in_range[others]).sum(axis=1) >= need
            others, need = others[keep], need[keep]
            if len(others):
                marked[own] = True
                for a in range(0, len(others), 256):
                    some = others[a : a + 256]
                    n = lengths[some]
                    hits = marked[all_shingles[ranges(starts[some], n)]]
                    shared = np.add.reduceat(hits, np.cumsum(n) - n, dtype=np.int64)
                    for y in some[shared >= need[a : a + 256]]:
                        if root[x] != root[y]:
                            edges.append((int(ids[x]), int(ids[y])))
                            root[root == root[y]] = root[x]
                marked[own] = False
    a, b = zip(*edges, strict=True) if edges else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def linked_sets(texts: DataFrame, n_rows: int) -> DataFrame:
    """Links a, b between the sets, by their ids, of a table with the one column text.

    The links connect all sets that are similar enough, directly or through others.
    """
    packed = "slice long, bucket long, texts binary, keys binary, sets binary, sizes binary"
    shared = (
        texts.mapInArrow(_by_bucket(max(16, n_rows // BUCKET_ROWS)), packed)
        .groupBy("bucket")
        .applyInArrow(_shared_shingles, f"{packed}, ranks binary")
    )
    sets = shared.groupBy("slice").applyInArrow(_candidates, "set_id long, size long, shingles binary")
    sets = stored(sets, "near-duplicates")
    postings = sets.mapInArrow(_prefixes, "shingle long, set_id long")
    # Sets that share a prefix shingle, directly or through others, meet in one group.
    least = postings.groupBy("shingle").agg(F.min("set_id").alias("b"), F.max("set_id").alias("top")).where("b != top")
    group = connected_components(postings.join(least, "shingle").select(F.col("set_id").alias("a"), "b"))
    group = group.select(F.col("node").alias("set_id"), F.col("root").alias("group"))
    grouped = sets.join(group, "set_id").dropDuplicates(["set_id"])  # else copies from several slices
    blocks = in_blocks(grouped, "group", "set_id", "size", BLOCK_SHINGLES)
    return blocks.groupBy("group", "i", "j").applyInArrow(_links, "a long, b long")


def _with_roots(rows: DataFrame, text: str) -> DataFrame:
    """rows with set_size, set_id and root: the same for all rows that links connect."""
    links = linked_sets(rows.select(F.col(text).alias("text")), rows.count())
    roots = connected_components(links).select(F.col("node").alias("set_id"), "root")
    return with_sets(rows, text).join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))


def components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links reach, of every row.

    Words are compared without the case of A-Z. Null and empty texts have no shingles and
    link with nothing, so they are components of their own; repeated rows link like
    other copies. A null doc_id is never the smallest unless it is alone.
    """
    rows = stored(_with_roots(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text").drop("text"), "near-duplicates")
    smallest = rows.where("set_size > 0").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return rows.join(smallest, "root", "left").select(
        "doc_id",
        F.col("set_size").alias("n_shingles"),
        F.when(F.col("set_size") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """docs without near duplicates: of each component the row with the smallest doc_id stays.

    Rows without words all stay; of repeated rows one stays.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(text).alias("text"))
    rows = _with_roots(rows, "text").drop("text")
    order = Window.partitionBy("root").orderBy(F.col("doc").getField(doc_id).asc_nulls_last(), "set_id")
    best = rows.where("set_size > 0").withColumn("place", F.row_number().over(order)).where("place = 1")
    return best.select("doc.*").union(rows.where("set_size = 0").select("doc.*"))
