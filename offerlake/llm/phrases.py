"""Phrases whose words stand together more often than their parts would suggest.

All counts come from one table of windows: each word with up to three words after it, padded
where its piece of text ends. A shorter phrase is the first part of a window, so a ROLLUP over
the window's columns sums the windows into the counts of all phrases, words and languages.

Most windows begin with a phrase that is too rare to matter. Windows that start alike meet in
one task, which pads each of them from the word on that makes its beginning too rare, and only
what is left goes to the ROLLUP. A start of very common words alone would bring too many windows
into one task; such windows are dealt by further words, up to the first less common one, and
their beginnings are never judged there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlake.llm.tables import stored
from offerlake.llm.words import WHITE, Words, mixed, ranges, slices, split_words

LONGEST = 4
#: A word is very common when it makes up this share of all words; at most 1 / COMMON words do.
COMMON = 1 / 5_000
#: Windows that one task sorts, on average.
BUCKET_WINDOWS = 1_000_000
#: Bytes of text whose equal windows are counted together before they are sent.
SLICE_BYTES = 1 << 23
#: Tasks that rank the phrases of one language first, each for itself.
RANKING_TASKS = 64

BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
COLUMNS = [f"w{i}" for i in range(1, LONGEST + 1)]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of slices of texts in one language; columns are lang and text."""
    for batch in batches:
        languages = batch.column(0).fill_null("und")
        for lang in languages.unique().to_pylist():
            for part in slices(batch.filter(pc.equal(languages, lang)), 1, SLICE_BYTES):
                yield lang, split_words(part.column(1), lower=True, separators=WHITE | BREAKS)


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    small = np.arange(256, dtype=np.uint8)
    small[ord("A") : ord("Z") + 1] += 32
    for _, words in _by_language(batches):
        ids, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
        starts, lengths = words.starts[first], words.ends[first] - words.starts[first]
        data = small[words.data[ranges(starts, lengths)]] if len(ids) else words.data
        offsets = pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64))
        texts = pa.LargeStringArray.from_buffers(len(ids), offsets, pa.py_buffer(data)).cast(pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), texts, pa.array(counts)], names=["id", "word", "n"])


def _windows(words: Words) -> np.ndarray:
    """A row of LONGEST word numbers per word, from 1, with 0 after the end of its piece."""
    n = len(words.hashes)
    breaks = np.concatenate([[0], np.cumsum(BREAKS[words.data])])
    text = np.repeat(np.arange(len(words.offsets) - 1), words.counts())
    same = (breaks[words.starts[1:]] == breaks[words.starts[:-1]]) & (text[1:] == text[:-1]) if n else np.zeros(0, bool)
    windows = np.zeros((n, LONGEST), np.uint32)
    inside = np.ones(n, bool)
    for i in range(LONGEST):
        own = np.flatnonzero(inside)
        windows[own, i] = own + i + 1
        inside &= np.concatenate([same[i:], np.zeros(min(n, i + 1), bool)])
    return windows


def _dealt(common: np.ndarray, n_buckets: int):
    """Counts of equal windows, packed by bucket: word ids, and windows as numbers of these ids."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _by_language(batches):
            if not len(words.hashes):
                continue
            ids, number = np.unique(words.hashes, return_inverse=True)
            windows = np.concatenate([[0], number + 1]).astype(np.uint32)[_windows(words)]
            is_common = np.concatenate([[False], np.isin(ids, common)])
            ids = np.concatenate([np.zeros(1, np.uint64), ids])
            start, whole, undecided = ids[windows[:, 0]], ids[windows[:, 0]], is_common[windows[:, 0]]
            for i in range(1, LONGEST):
                whole = mixed(whole + ids[windows[:, i]])
                start = np.where(undecided, whole, start)
                undecided &= is_common[windows[:, i]]
            # Equal windows become neighbours within their bucket.
            key = ((mixed(start) % np.uint64(n_buckets)) << np.uint64(32)) | (whole >> np.uint64(32))
            order = np.argsort(key)
            windows, bucket = windows[order], (key[order] >> np.uint64(32)).astype(np.int64)
            new = np.flatnonzero(np.concatenate([[True], (windows[1:] != windows[:-1]).any(axis=1) | (bucket[1:] != bucket[:-1])]))
            counts = np.diff(new, append=len(windows)).astype("<u4")
            windows, bucket = windows[new], bucket[new]
            edges = np.flatnonzero(np.diff(bucket, prepend=-1))
            for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(bucket)], strict=True):
                own, places = np.unique(windows[a:b].T, return_inverse=True)
                packed = [own_ids.tobytes() for own_ids in (ids[own].astype("<u8"), places.astype("<u4"), counts[a:b])]
                row = {"bucket": [int(bucket[a])], "lang": [lang], "n": [b - a]}
                row |= {name: [pa.compress(x, codec="zstd", asbytes=True)] for name, x in zip(("ids", "places", "counts"), packed, strict=True)}
                yield pa.RecordBatch.from_pydict(row | {"n_ids": [len(own)]}, DEALT)

    return over


DEALT = pa.schema(
    {
        "bucket": pa.int64(),
        "lang": pa.string(),
        "n": pa.int64(),
        "ids": pa.binary(),
        "places": pa.binary(),
        "counts": pa.binary(),
        "n_ids": pa.int64(),
    }
)


def _padded(common: np.ndarray, least: int):
    """The windows of a bucket, each cut where its beginning gets too rare, and counted together."""

    def unpack(packed: bytes, size: int, kind: str) -> np.ndarray:
        return np.frombuffer(pa.decompress(packed, size * int(kind[-1]), codec="zstd", asbytes=True), kind)

    def over(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        languages = sorted({row["lang"] for row in rows})
        tables = [unpack(row["ids"], row["n_ids"], "<u8") for row in rows]
        ids, number = np.unique(np.concatenate([np.zeros(1, np.uint64), *tables]), return_inverse=True)
        first = np.cumsum([1, *[len(x) for x in tables]])
        places = [unpack(row["places"], row["n"] * LONGEST, "<u4").reshape(LONGEST, -1) for row in rows]
        windows = np.concatenate([number[x + start] for x, start in zip(places, first, strict=False)], axis=1)
        counts = np.concatenate([unpack(row["counts"], row["n"], "<u4") for row in rows]).astype(np.int64)
        is_common = np.isin(ids, common)
        # Each window's beginning so far has a number; `begins` holds their words, from the language on.
        at = np.repeat([languages.index(row["lang"]) for row in rows], [row["n"] for row in rows])
        begins, language = np.zeros((len(languages), 0), np.int64), np.arange(len(languages))
        open_start = np.ones(len(languages), bool)  # very common words alone, so other tasks have more of it
        out = []
        for i in range(LONGEST):
            known, longer = np.unique((at << 32) | windows[i], return_inverse=True)
            before, word = known >> 32, known & ((1 << 32) - 1)
            still_open = open_start[before] & is_common[word]
            keep = (word > 0) & (still_open | (np.bincount(longer, counts, len(known)) >= least))
            going = keep[longer]
            sums = np.bincount(at[~going], counts[~going], len(begins)).astype(np.int64)
            out.append((begins, language, sums))
            begins = np.column_stack([begins[before], word])[keep]
            language, open_start = language[before][keep], still_open[keep]
            at, windows, counts = (np.cumsum(keep) - 1)[longer[going]], windows[:, going], counts[going]
        out.append((begins, language, np.bincount(at, counts, len(begins)).astype(np.int64)))
        tables = []
        for begins, language, sums in out:
            own = np.flatnonzero(sums)
            begins = np.pad(begins[own], ((0, 0), (0, LONGEST - begins.shape[1])))
            columns = [pa.array(ids[column].view(np.int64), mask=column == 0) for column in begins.T]
            names = pa.array([languages[x] for x in language[own]], pa.string())
            tables.append(pa.table([names, *columns, pa.array(sums[own])], names=["lang", *COLUMNS, "n"]))
        return pa.concat_tables(tables)

    return over


def phrase_counts(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """lang, words (a list of ids) and n of all phrases, words and languages that occur `least` times.

    A language has an empty list. docs has lang and text; words has id and n of every word.
    """
    total = words.agg(F.sum("n")).first()[0] or 0
    common = np.array([row["id"] for row in words.where(F.col("n") > total * COMMON).select("id").collect()], np.int64).view(np.uint64)
    packed = "bucket long, lang string, n long, ids binary, places binary, counts binary, n_ids long"
    columns = ", ".join(f"{c} long" for c in COLUMNS)
    windows = (
        docs.mapInArrow(_dealt(common, max(16, total // BUCKET_WINDOWS)), packed)
        .groupBy("bucket")
        .applyInArrow(_padded(common, least), f"lang string, {columns}, n long")
    )
    sums = windows.rollup("lang", *COLUMNS).agg(F.sum("n").alias("n"), F.grouping_id().alias("rolled"))
    # A ROLLUP row stands for a phrase of as many words as its columns; padding is not a word.
    length = sum(((F.col("rolled").bitwiseAND(1 << i) == 0).cast("int") for i in range(LONGEST)), F.lit(0))
    phrase = F.slice(F.array(*COLUMNS), 1, length)
    sums = sums.where((F.col("rolled") < 1 << LONGEST)).select("lang", phrase.alias("words"), "n")
    return sums.where(~F.exists("words", lambda w: w.isNull()) & ((F.col("n") >= least) | (F.size("words") == 0)))


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(20,0)")


def _parts(longest: int) -> Column:
    """Every shorter phrase of two words or more inside the words of a row."""
    inside = [(start, size) for size in range(2, longest) for start in range(1, longest - size + 2)]
    found = [F.when(F.size("words") > F.lit(size), F.slice("words", start, size)) for start, size in inside]
    return F.array_distinct(F.filter(F.array(*found), lambda p: p.isNotNull() & (F.size(p) > 1)))


def mine_phrases(docs: DataFrame, least: int = 30, best: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The `best` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Words are compared without the case of A-Z; a phrase has two to four of them, within a
    piece between punctuation marks or line breaks. a is how often the phrase occurs, at
    least `least` times, and n the number of words in its language. A phrase is as good as
    its worst cut in two: l and r count the parts, and score is 2,000,000 * a / (l + r), rounded
    down. Phrases that mostly (80%) occur inside one longer phrase are left out. Equal scores
    are ranked by a, then by the phrase's bytes.

    A null language is 'und'; null texts have no words; repeated rows count each time. Word ids
    are 64-bit hashes.
    """
    docs = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    words = docs.mapInArrow(_vocabulary, "id long, word string, n long").groupBy("id", "word").agg(F.sum("n").alias("n"))
    words = stored(words, "phrases")
    counts = stored(phrase_counts(docs, words, least), "phrases")
    phrases = counts.where(F.size("words") > 1)
    inside = phrases.where(F.size("words") > 2).select("lang", F.explode(_parts(LONGEST)).alias("words"), F.col("n").alias("longer"))
    inside = inside.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    phrases = phrases.join(inside, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (_exact("longer") * 100 < _exact("n") * 80)
    )
    cuts = phrases.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("words", 1, F.col("k")), "right": F.slice("words", F.col("k") + 1, LONGEST)})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("words").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    scored = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "words", "a", "cut.l", "cut.r", "cut.score")
    # Each task keeps its own best, ties included, so that a language's last ranking has few rows.
    task = F.pmod(F.xxhash64("words"), F.lit(RANKING_TASKS))
    order = [F.col("score").desc(), F.col("a").desc()]
    near = scored.withColumn("task", task).withColumn("place", F.rank().over(Window.partitionBy("lang", "task").orderBy(*order)))
    near = near.where(F.col("place") <= best).drop("task", "place")
    spelled = near.select("lang", "words", F.posexplode("words").alias("at", "id")).join(words.select("id", "word"), "id")
    spelled = spelled.groupBy("lang", "words").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    phrase = F.array_join(F.transform("spelled", lambda w: w["word"]), " ")
    totals = counts.where(F.size("words") == 0).select("lang", "n")
    ranked = near.join(spelled, ["lang", "words"]).withColumn("phrase", phrase)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")))
    return ranked.where(F.col("rank") <= best).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
