"""Removing passages that a corpus holds more than once.

A passage repeats if a window of LENGTH words starts in two places. Suffix automata find
all such windows: while a text is read into the automaton of a shard, the length of the
longest suffix that was there before is its matching statistic, and where it reaches LENGTH,
both places repeat.

Reading every document past the automaton of every shard would take time quadratic in the
corpus. So documents are cut into pieces around anchors: the anchor of a window is the
smallest hash of the short word runs in it, and equal windows have equal anchors. Pieces
whose anchor occurs once match nothing. Pieces with equal anchors go to the same shard, whose
automaton is built in the task that gets them. Copies of a piece are counted on the way and
only one is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.llm.components import in_blocks
from offerlake.llm.tables import stored
from offerlake.llm.words import Words, slices, split_words

LENGTH = 35
#: Words of the runs among which anchors are chosen.
ANCHOR = 10
#: Documents per bucket of anchors, pieces per shard on average, and words an automaton holds.
BUCKET_ROWS, SHARD_PIECES, SHARD_WORDS = 2500, 1000, 200_000

PIECE = np.dtype([("anchor", "<u8"), ("content", "<u8"), ("text", "<i8"), ("start", "<u4"), ("windows", "u1"), ("copied", "u1")])
SPAN = np.dtype([("start", "<u4"), ("end", "<u4")])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def pieces(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: first window, number of windows, anchor and digest.

    A run ends where its anchor leaves, so one that occurs twice in a window starts two runs.
    """
    windows, first = words.runs(LENGTH)
    if not len(first):
        nothing = np.zeros(0, np.int64)
        return nothing, nothing, nothing.astype(np.uint64), nothing.astype(np.uint64)
    short = words.all_runs(ANCHOR)
    anchors = _least(short, LENGTH - ANCHOR + 1)[first]
    new = np.ones(len(first), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (short[first[:-1]] == anchors[:-1]) | (first[1:] != first[:-1] + 1)
    starts = np.flatnonzero(new)
    return first[starts], np.diff(starts, append=len(first)), anchors[starts], np.add.reduceat(windows, starts)


def _anchored(n_buckets: int):
    """The pieces of all texts by buckets of anchors; a text in a slice several times is marked as copied."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, 1 << 22):
                texts, once, copies = np.unique(part.column(0).to_numpy(), return_index=True, return_counts=True)
                found = []
                distinct = pa.RecordBatch.from_arrays([pa.array(once), part.column(1).take(pa.array(once))], names=["at", "text"])
                done = 0
                for some in slices(distinct, 1, 1 << 20):
                    words = split_words(some.column(1))
                    first, windows, anchor, content = pieces(words)
                    owner = np.searchsorted(words.offsets, first, side="right") - 1
                    rows = np.zeros(len(first), PIECE)
                    rows["anchor"], rows["content"], rows["windows"] = anchor, content, windows
                    rows["text"], rows["copied"] = texts[done + owner], copies[done + owner] > 1
                    rows["start"] = first - words.offsets[owner]
                    found.append(rows)
                    done += len(some)
                rows = np.concatenate(found) if found else np.zeros(0, PIECE)
                bucket = (rows["anchor"] % np.uint64(n_buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                rows, bucket = rows[order], bucket[order]
                edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=n_buckets))[: len(np.unique(bucket)) + 1]
                packed = [rows[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[edges[:-1]], pa.int64()), pa.array(packed, pa.binary())], names=["bucket", "pieces"]
                )

    return over


def _changes(rows: np.ndarray, *names: str) -> np.ndarray:
    """Where any of the fields differs from the row before."""
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for name in names:
        new[1:] |= rows[name][1:] != rows[name][:-1]
    return new


def _spans(rows: np.ndarray) -> np.ndarray:
    """The words that the windows of each piece cover."""
    spans = np.zeros(len(rows), SPAN)
    spans["start"], spans["end"] = rows["start"], rows["start"] + rows["windows"] + np.uint32(LENGTH - 1)
    return spans


def _shared_pieces(table: pa.Table) -> pa.Table:
    """Of the pieces in a bucket whose anchor occurs again: spans that repeat, and pieces to compare.

    Pieces with equal windows all repeat. The first of them stands for the others in the
    comparison with pieces that only share the anchor; rows to compare have an anchor.
    """
    rows = np.frombuffer(b"".join(table["pieces"].to_pylist()), PIECE)
    rows = rows[np.lexsort((rows["start"], rows["text"], rows["content"], rows["anchor"]))]
    new = _changes(rows, "anchor", "content", "text", "start")  # else the same text from another slice
    copied = np.bincount(np.cumsum(new) - 1, rows["copied"] | ~new) > 0
    rows = rows[new]
    content = np.cumsum(_changes(rows, "anchor", "content")) - 1
    repeated = rows[copied | (np.bincount(content)[content] > 1)]
    firsts = rows[_changes(rows, "anchor", "content")]
    anchor = np.cumsum(_changes(firsts, "anchor")) - 1
    compared = firsts[np.bincount(anchor)[anchor] > 1]
    repeated = repeated[np.argsort(repeated["text"], kind="stable")]
    texts = np.flatnonzero(_changes(repeated, "text"))
    spans = [x.tobytes() for x in np.split(_spans(repeated), texts[1:])] if len(texts) else []
    spans += [x.tobytes() for x in _spans(compared)]
    anchors = pa.concat_arrays([pa.nulls(len(texts), pa.int64()), pa.array(compared["anchor"].view(np.int64))])
    text = pa.array(np.concatenate([repeated["text"][texts], compared["text"]]))
    return pa.table({"text": text, "anchor": anchors, "spans": pa.array(spans, pa.binary())})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the pieces to compare, as hashes. Copies of a text are cut once a batch."""
    for batch in batches:
        once = np.unique(batch["text"].to_numpy(), return_index=True)[1]
        for part in slices(batch.take(pa.array(once)), 1, 1 << 20):
            words = split_words(part.column(1))
            rows = []
            for i, (text, wanted) in enumerate(zip(part["text"].to_pylist(), part["pieces"].to_pylist(), strict=True)):
                hashes = words.hashes[words.offsets[i] : words.offsets[i + 1]]
                for piece in wanted:
                    start, end = np.frombuffer(piece["spans"], SPAN)[0].tolist()
                    own = hashes[start:end]
                    rows.append((text, start, piece["shard"], len(own), own.tobytes()))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, CUT.types, strict=True)], schema=CUT)


CUT = pa.schema({"text": pa.int64(), "start": pa.int64(), "shard": pa.int64(), "size": pa.int64(), "words": pa.binary()})


class SuffixAutomaton:
    """The substrings of the sequences read so far.

    State 0 is the empty string. Each state has the length of its longest string, the link
    to its longest suffix in another state, the next states, and where its strings first ended.
    """

    def __init__(self) -> None:
        self.length, self.link, self.next, self.end = [0], [-1], [{}], [-1]
        self.last = 0

    def restart(self) -> None:
        """The next word starts a new sequence."""
        self.last = 0

    def _add(self, length: int, link: int, following: dict[int, int], end: int) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        self.end.append(end)
        return len(self.length) - 1

    def _split(self, state: int, by: int, word: int) -> int:
        """A state of its own for the strings of `state` that are one word longer than those of `by`, or shorter."""
        clone = self._add(self.length[by] + 1, self.link[state], dict(self.next[state]), self.end[state])
        self.link[state] = clone
        while by >= 0 and self.next[by].get(word) == state:
            self.next[by][word] = clone
            by = self.link[by]
        return clone

    def read(self, word: int, end: int) -> int:
        """Reads a word that ends at `end`; returns the state of the longest suffix that was there before."""
        at = self.last
        known = self.next[at].get(word)
        if known is not None:
            if self.length[known] != self.length[at] + 1:
                known = self._split(known, at, word)
            self.last = known
            return known
        new = self._add(self.length[at] + 1, 0, {}, end)
        self.last = new
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            state = self.next[at][word]
            if self.length[state] != self.length[at] + 1:
                state = self._split(state, at, word)
            self.link[new] = state
        return self.link[new]


def _repeated_windows(table: pa.Table) -> pa.Table:
    """Reads the pieces of a shard into its automaton; returns the spans that occur twice, per piece."""
    automaton = SuffixAutomaton()
    read, length, end_of = automaton.read, automaton.length, automaton.end
    sequences = [np.frombuffer(x, "<u8") for x in table["words"].to_pylist()]
    ends = np.cumsum([len(x) for x in sequences])
    closes = np.zeros(int(ends[-1]), bool)  # whether a repeated window ends at this word
    at = 0
    for sequence in sequences:
        automaton.restart()
        for word in sequence.tolist():
            before = read(word, at)
            if length[before] >= LENGTH:
                closes[at] = closes[end_of[before]] = True
            at += 1
    own = np.flatnonzero(closes)
    piece = np.searchsorted(ends, own, side="right")
    found = np.zeros(len(own), SPAN)
    begin = (table["start"].to_numpy() + table["size"].to_numpy() - ends)[piece] + own
    found["start"], found["end"] = begin - LENGTH + 1, begin + 1
    edges = np.flatnonzero(np.diff(piece, prepend=-1))
    packed = [x.tobytes() for x in np.split(found, edges[1:])] if len(edges) else []
    return pa.table({"text": table["text"].to_numpy()[piece[edges]], "spans": pa.array(packed, pa.binary())})


def _remove(text: int, spans: int):
    """Adds what is left of each text once the words in its spans are cut."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, 1 << 20):
                words = split_words(part.column(text))
                removed, kept = [], []
                for i, (own, found) in enumerate(zip(part.column(text).to_pylist(), part.column(spans).to_pylist(), strict=True)):
                    if not found:
                        removed.append(0)
                        kept.append(own or "")
                        continue
                    first, last = words.offsets[i], words.offsets[i + 1]
                    found = np.frombuffer(b"".join(found), SPAN)
                    change = np.zeros(last - first + 1, np.int64)
                    np.add.at(change, found["start"], 1)
                    np.add.at(change, found["end"], -1)
                    cut = np.cumsum(change[:-1]) > 0
                    removed.append(int(cut.sum()))
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], cut, [False]]).astype(np.int8)))
                    body, base, at, left = own.encode(), words.texts[i], 0, []
                    for a, b in edges.reshape(-1, 2).tolist():
                        left.append(body[at : words.starts[first + a] - base])
                        at = words.ends[first + b - 1] - base
                    kept.append(b"".join([*left, body[at:]]).decode())
                added = [pa.array(words.counts(), pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
                names = [*part.schema.names, "n_words", "n_removed", "kept"]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names=names)

    return over


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """What is left of each text without the passages that occur again, in it or in another.

    Every word in a window of LENGTH words that starts in two places of the corpus goes,
    in all of these places. Words are compared exactly. Returns doc (a struct of the whole
    row), n_words and n_removed (long) and kept, the text with its spacing but without the
    removed words. Null and empty texts keep the empty text; repeated rows count as
    places of their own, so all their windows repeat.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.xxhash64(text).alias("text"), F.col(text).alias("body")
    )
    bodies = rows.select("text", "body").where("body is not null")
    n_buckets = max(16, docs.count() // BUCKET_ROWS)
    shared = stored(
        bodies.mapInArrow(_anchored(n_buckets), "bucket long, pieces binary")
        .groupBy("bucket")
        .applyInArrow(_shared_pieces, "text long, anchor long, spans binary"),
        "repeats",
    )
    compared = shared.where("anchor is not null")
    n_shards = max(16, compared.count() // SHARD_PIECES)
    wanted = compared.groupBy("text").agg(
        F.collect_list(F.struct(F.pmod("anchor", F.lit(n_shards)).alias("shard"), "spans")).alias("pieces")
    )
    cut = stored(
        bodies.join(wanted, "text").mapInArrow(_cut, "text long, start long, shard long, size long, words binary"), "repeats"
    )
    found = (
        in_blocks(cut, "shard", "text", "size", SHARD_WORDS)
        .groupBy("shard", "i", "j")
        .applyInArrow(_repeated_windows, "text long, spans binary")
    )
    spans = shared.where("anchor is null").select("text", "spans").union(found)
    spans = spans.groupBy("text").agg(F.collect_list("spans").alias("spans"))
    joined = rows.join(spans, "text", "left").select("doc", "body", "spans")
    added = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())]
    schema = T.StructType([*joined.schema.fields, *added])
    return joined.mapInArrow(_remove(1, 2), schema).select("doc", "n_words", "n_removed", "kept")
