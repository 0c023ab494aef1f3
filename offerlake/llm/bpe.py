"""Byte-level BPE encoding and decoding that encodes each distinct word once.

Texts are split into pre-tokens by the vocabulary's pattern. Most pre-tokens repeat, so a
chunk of documents is kept as a dictionary of its distinct pre-tokens and, per document,
their numbers by position. The dictionaries are shuffled by pre-token, each distinct one is
encoded once, and the ids go back to their chunks, where the positions put the documents
together again.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from offerlake.llm.words import ranges, slices

#: The split pattern of the rank files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of text whose pre-tokens share a dictionary, and bytes handled in one step.
CHUNK, STEP = 1 << 24, 1 << 20
#: Ids decoded in one step.
DECODED = 1 << 17
#: Documents per bucket of pre-tokens: a bucket's pre-tokens are encoded in one task.
BUCKET_ROWS = 2000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens and ids of a rank file: a base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed by byte planes."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, count * 4, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").reshape(-1).astype(np.int64)


def _split(n_buckets: int, kind: pa.DataType):
    """Documents as numbers into the dictionary of their chunk, and the dictionary by buckets of its words.

    A row has some documents with the places of all their words, or the words of a bucket
    with their places in the dictionary, which ascend and are kept as differences.
    """
    schema = pa.schema(
        {
            "chunk": pa.binary(),
            "doc_ids": pa.list_(kind),
            "counts": pa.binary(),
            "count": pa.int64(),
            "places": pa.binary(),
            "bucket": pa.int32(),
            "lengths": pa.binary(),
            "words": pa.binary(),
        }
    )

    def dictionary(chunk: bytes, known: dict[str, int]) -> pa.RecordBatch:
        words = [w.encode() for w in known]
        buckets = np.array([zlib.crc32(w) % n_buckets for w in words])
        order = np.argsort(buckets, kind="stable")
        rows = []
        for part in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
            own = [words[i] for i in part]
            rows.append(
                {
                    "chunk": chunk,
                    "count": len(own),
                    "places": _pack(np.diff(part, prepend=0)),
                    "bucket": int(buckets[part[0]]),
                    "lengths": _pack(np.array([len(w) for w in own])),
                    "words": pa.compress(b"".join(own), codec="zstd", asbytes=True),
                }
            )
        return pa.RecordBatch.from_pylist(rows, schema)

    def documents(chunk: bytes, part: pa.RecordBatch, known: dict[str, int], find) -> pa.RecordBatch:
        found = [find(text) if text else () for text in part.column(1).to_pylist()]
        counts = np.array([len(f) for f in found], np.int64)
        coded = pa.array([w for f in found for w in f], pa.string()).dictionary_encode()
        numbers = np.array([known.setdefault(w, len(known)) for w in coded.dictionary.to_pylist()], np.int64)
        places = numbers[coded.indices.to_numpy()]
        row = {"chunk": chunk, "doc_ids": part.column(0).to_pylist(), "counts": _pack(counts)}
        return pa.RecordBatch.from_pylist([row | {"count": len(places), "places": _pack(places)}], schema)

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(PATTERN).findall
        partition, number = TaskContext.get().partitionId(), 0
        chunk, size, known = b"", 0, {}
        for batch in batches:
            for part in slices(batch, 1, STEP):
                if not size:  # named alike whenever the same rows are read again
                    number += 1
                    chunk = b"%d %d %d" % (partition, number, zlib.crc32(repr(part.column(0).to_pylist()).encode()))
                yield documents(chunk, part, known, find)
                size += max(1, part.column(1).nbytes)
                if size >= CHUNK and known:
                    yield dictionary(chunk, known)
                    size, known = 0, {}
        if known:
            yield dictionary(chunk, known)

    return over


def _encode_words(ranks: dict[bytes, int]):
    """The ids of each distinct word of a bucket, sent back to every chunk that has it."""

    def encode(group: pa.Table) -> pa.Table:
        tokenizer = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        known: dict[bytes, list[int]] = {}
        rows = []
        for row in group.select(["chunk", "count", "places", "lengths", "words"]).to_pylist():
            ends = np.cumsum(_unpack(row["lengths"], row["count"])).tolist()
            text = pa.decompress(row["words"], ends[-1], codec="zstd", asbytes=True)
            ids = []
            for start, end in zip([0, *ends], ends, strict=False):
                word = text[start:end]
                if word not in known:
                    known[word] = tokenizer.encode_ordinary(word.decode())
                ids.append(known[word])
            flat = np.array([i for word in ids for i in word])
            rows.append(
                {
                    "chunk": row["chunk"],
                    "count": row["count"],
                    "places": row["places"],
                    "lengths": _pack(np.array([len(word) for word in ids])),
                    "n_ids": len(flat),
                    "ids": _pack(flat),
                }
            )
        return pa.Table.from_pylist(rows, ENCODED)

    return encode


ENCODED = pa.schema(
    {
        "chunk": pa.binary(),
        "count": pa.int64(),
        "places": pa.binary(),
        "lengths": pa.binary(),
        "n_ids": pa.int64(),
        "ids": pa.binary(),
    }
)


def _reassemble(docs: pa.Table, words: pa.Table) -> pa.Table:
    """The documents of a chunk with the ids of their words in the order of their positions."""
    words = words.to_pylist()
    n_words = sum(row["count"] for row in words)
    starts, lengths = np.zeros(n_words, np.int64), np.zeros(n_words, np.int64)
    ids, at = [np.zeros(0, np.int64)], 0
    for row in words:
        places, own = _unpack(row["places"], row["count"]), _unpack(row["lengths"], row["count"])
        places = np.cumsum(places)
        lengths[places], starts[places] = own, at + np.cumsum(own) - own
        ids.append(_unpack(row["ids"], row["n_ids"]))
        at += row["n_ids"]
    ids = np.concatenate(ids).astype("<u4")
    tables = []
    for row in docs.select(["counts", "count", "places"]).to_pylist():
        doc_ids = docs["doc_ids"][len(tables)].values
        ends = np.cumsum(_unpack(row["counts"], len(doc_ids)))
        places = _unpack(row["places"], row["count"])
        if places.max(initial=-1) >= n_words:
            raise RuntimeError("the texts came in another order when they were read again; write them to a table first")
        tokens = ids[ranges(starts[places], lengths[places])]
        ends = np.concatenate([[0], np.cumsum(lengths[places])])[ends]
        packed = pa.array([x.tobytes() for x in np.split(tokens, ends[:-1])], pa.binary())
        n_tokens = pa.array(np.diff(ends, prepend=0))
        tables.append(pa.table({"doc_id": doc_ids, "n_tokens": n_tokens, "ids": packed}))
    return pa.concat_tables(tables)


def encode(docs: DataFrame, ranks_path: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every text, without special tokens.

    ranks_path is a rank file, by default the one in TOKENIZER_DIR; the driver reads it.
    Returns doc_id, n_tokens long and ids, the little-endian unsigned 32-bit ids as
    binary. A null or empty text has no ids; repeated rows and null doc_ids keep a row
    each; other columns are ignored.

    docs is read twice, once for the words and once for their places, and must give the
    same rows in the same order, as files do. Keeping the places in a table in between
    would take as much disk as the texts.
    """
    ranks = read_ranks(ranks_path or default_ranks())
    docs = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    key = docs.schema["doc_id"].dataType.simpleString()
    kind = _arrow_type(docs.schema["doc_id"].dataType)
    n_buckets = max(16, docs.count() // BUCKET_ROWS)
    documents = f"doc_ids array<{key}>, counts binary, count long, places binary"
    schema = f"chunk binary, {documents}, bucket int, lengths binary, words binary"
    split = docs.mapInArrow(_split(n_buckets, kind), schema)
    encoded = (
        split.where("bucket is not null")
        .groupBy("bucket")
        .applyInArrow(_encode_words(ranks), "chunk binary, count long, places binary, lengths binary, n_ids long, ids binary")
    )
    documents = split.where("bucket is null").select("chunk", "doc_ids", "counts", "count", "places")
    return (
        documents.groupBy("chunk")
        .cogroup(encoded.groupBy("chunk"))
        .applyInArrow(_reassemble, f"doc_id {key}, n_tokens long, ids binary")
    )


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """encoded with a column decoded: the bytes of its ids, joined from the table of tokens.

    Bytes, not text, as a cut list of ids can end inside a character. Null ids decode to
    no bytes.
    """
    ranks = read_ranks(ranks_path or default_ranks())
    tokens = np.zeros(max(ranks.values()) + 1, object)
    tokens[:] = b""
    for token, rank in ranks.items():
        tokens[rank] = token
    lengths = np.array([len(t) for t in tokens])
    starts, table = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(tokens), np.uint8)

    def texts(column: Iterable[bytes | None]) -> Iterator[bytes]:
        for packed in column:
            ids = np.frombuffer(packed or b"", "<u4")
            parts = [ids[at : at + DECODED] for at in range(0, len(ids), DECODED)]
            yield b"".join(table[ranges(starts[part], lengths[part])].tobytes() for part in parts)

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.schema.get_field_index("ids")
            for part in slices(batch, ids, 1 << 22):
                decoded = pa.array(texts(part.column(ids).to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(over, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))
