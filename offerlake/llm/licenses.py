"""Finding license texts inside documents.

An inverted index holds winnowed fingerprints of the license templates: of each few consecutive
runs of three words, the one with the smallest hash. Places of a document with enough fingerprints
of one template, at nearly the same distance from its start, are candidates. There, a banded
alignment (the longest common subsequence of template and document words whose distance stays
within the band) measures how much of the template is there, and where. Words that tell a license
from its siblings (name, variant, version) must stand there unbroken.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offerlake.llm.words import NOT_ALPHANUMERIC, ranges, slices, split_words


def _read_templates() -> dict[str, tuple[str, ...]]:
    """The paragraphs of license_notices and the whole files of license_texts, by the license in the file's name.

    A text whose name ends in _terms is the part without preamble and appendix.
    """
    templates: dict[str, tuple[str, ...]] = {}
    for folder in ("license_notices", "license_texts"):
        for file in sorted((files("offerlake.llm") / folder).iterdir(), key=lambda file: file.name):
            name, text = file.name.removesuffix(".txt").removesuffix("_terms"), file.read_text("utf-8").strip()
            found = text.split("\n\n") if folder == "license_notices" else [text]
            templates[name] = (*templates.get(name, ()), *found)
    return templates


#: Whole license texts, notices and statements by SPDX identifier, as they stand in files and documents.
#: Words in double braces must match without others between them.
TEMPLATES: dict[str, tuple[str, ...]] = _read_templates()

#: Words in a run, and consecutive runs of which one is a fingerprint.
RUN, WINNOW = 3, 4
#: Share of a template's fingerprints that a candidate has. With a fifth of the words missing, about 40% are left.
LEAST_RUNS = 0.1


def common_words(template: list[int], words: list[int], low: int, high: int) -> list[int]:
    """Places in words of a longest common subsequence with template, which ends as early as possible.

    Only words that stand low to high places later than in the template can match. Bit j of
    a row is 0 where template word j makes the subsequence longer (Hyyrö 2004).
    """
    bits: dict[int, int] = defaultdict(int)
    for j, word in enumerate(template):
        bits[word] |= 1 << j
    every = (1 << len(template)) - 1
    rows = [every]
    for i, word in enumerate(words):
        first, last = max(0, i - high), i - low
        band = (1 << last + 1) - (1 << first) if last >= first else 0
        same = rows[-1] & bits.get(word, 0) & band
        rows.append(((rows[-1] + same) | (rows[-1] - same)) & every)
    places = []
    i, j = len(words), len(template)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
            continue
        i -= 1
        if rows[i] >> (j - 1) & 1:
            places.append(i)
            j -= 1
    return places[::-1]


def align(template: list[int], words: list[int], low: int, high: int) -> tuple[int, int, int, int]:
    """Where a template stands in words: its matched words less the inserted ones, matched words, first and last place.

    low and high bound the band (see common_words). Matched words far from the others, with more words inserted than they add, do not count.
    """
    places = common_words(template, words, low, high)
    if not places:
        return 0, 0, 0, 0
    end = places[-1]
    turned = end - len(template) + 1  # read backwards, a distance d becomes turned - d
    places = [end - i for i in reversed(common_words(template[::-1], words[end::-1], turned - high, turned - low))]
    best, net, begin = (0, 0, 0, 0), 0, 0
    for k, place in enumerate(places):
        net -= place - places[k - 1] - 1 if k else 0
        if net <= 0:
            net, begin = 0, k
        net += 1
        best = max(best, (net, k - begin + 1, places[begin], place), key=lambda b: b[:2])
    return best


def _stands_in(phrase: np.ndarray, words: np.ndarray) -> bool:
    starts = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
    return any(np.array_equal(words[i : i + len(phrase)], phrase) for i in starts)


def _word_hashes(texts: list[str]) -> list[np.ndarray]:
    split = split_words(pa.array(texts, pa.string()), True, NOT_ALPHANUMERIC)
    return np.split(split.hashes, split.offsets[1:-1]) if texts else []


def _index(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of the templates: hashes in order, and the template and place of each; and their number per template.

    Runs that a template repeats don't tell a place, so they are left out before winnowing.
    """
    split = split_words(pa.array(texts), True, NOT_ALPHANUMERIC)
    hashes, first = split.runs(RUN)
    owner = np.searchsorted(split.offsets, first, side="right") - 1
    order = np.lexsort((owner, hashes))
    hashes, owner, at = hashes[order], owner[order], (first - split.offsets[owner])[order]
    new = np.ones(len(hashes) + 1, bool)
    new[1:-1] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    once = new[:-1] & new[1:]
    hashes, owner, at = hashes[once], owner[once], at[once]
    in_text = np.lexsort((at, owner))
    edges = np.searchsorted(owner[in_text], np.arange(len(texts) + 1))
    chosen = np.zeros(len(hashes), bool)
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        own = in_text[a:b]
        if len(own):
            windows = np.lib.stride_tricks.sliding_window_view(hashes[own], min(WINNOW, len(own)))
            chosen[own[windows.argmin(axis=1) + np.arange(len(windows))]] = True
    return hashes[chosen], owner[chosen], at[chosen], np.bincount(owner[chosen], minlength=len(texts))


def find_licenses(
    docs: DataFrame,
    templates: Mapping[str, tuple[str, ...]] = TEMPLATES,
    min_coverage: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """License texts in documents: one row per place where a template stands.

    Words are compared without case and ASCII punctuation. Returns doc_id, license,
    coverage (share of the template's words found in order), start and end (byte offsets
    of the passage in the UTF-8 text) and passage. Of overlapping matches the one with the
    most matched words less inserted ones stays, then the one with the higher coverage. Null and empty texts have no rows;
    repeated rows are scanned each; other columns are ignored.
    """
    names = [name for name, texts in templates.items() for _ in texts]
    texts = [text for texts in templates.values() for text in texts]
    bodies = _word_hashes(texts)
    marked = [_word_hashes(re.findall(r"(?s)\{\{(.*?)\}\}", text)) for text in texts]
    runs, owners, places, n_runs = _index(texts)
    lengths = np.array([len(body) for body in bodies])
    least = np.maximum(1, LEAST_RUNS * n_runs)
    # Shifts of one occurrence differ by a quarter of the template at most, so a stretch of this width, or
    # the one that begins in its middle, has them all. Two occurrences are further apart.
    half = np.maximum(2, lengths // 4)
    bits = np.uint64(64 - 16)
    likely = np.zeros(1 << 16, bool)
    likely[runs >> bits] = True

    def candidates(hashes: np.ndarray, first: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Rows of document, template and stretch with enough runs, given the runs of a batch."""
        low, high = np.searchsorted(runs, hashes), np.searchsorted(runs, hashes, side="right")
        hit = ranges(low, high - low)
        template = owners[hit]
        step = (np.repeat(first, high - low) - places[hit]) // half[template]
        doc = np.repeat(doc, high - low)
        keys = np.stack([np.tile(doc, 2), np.tile(template, 2), np.concatenate([step, step - 1])])
        keys, counts = np.unique(keys, axis=1, return_counts=True)
        return keys[:, counts >= least[keys[1]]].T

    def matches(hashes: np.ndarray, found: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(net and all matched words, template, first word, last word) of a text, given its candidates."""
        tried = set()
        for template, step in found.tolist():
            low = max(0, step * int(half[template]))
            # The template begins somewhere in the stretch, and may begin before the text does.
            band = step * int(half[template]) - low, (step + 2) * int(half[template]) - low
            words = hashes[low : (step + 2) * int(half[template]) + int(lengths[template])]
            if not all(_stands_in(phrase, words) for phrase in marked[template]):
                continue
            net, n, first, last = align(bodies[template].tolist(), words.tolist(), *band)
            passage = words[first : last + 1]
            if n >= min_coverage * lengths[template] and all(_stands_in(phrase, passage) for phrase in marked[template]):
                tried.add((net, n, template, low + first, low + last))
        kept: list[tuple[int, int, int, int, int]] = []
        for match in sorted(tried, key=lambda m: (-m[0], -m[1] / lengths[m[2]], m[2], m[3])):
            if all(match[4] < other[3] or match[3] > other[4] for other in kept):
                kept.append(match)
        return sorted(kept, key=lambda m: m[3])

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, 1 << 20):
                words = split_words(part.column(1), lower=True, separators=NOT_ALPHANUMERIC)
                hashes, first = words.runs(RUN)
                hit = np.flatnonzero(likely[hashes >> bits])
                hit = hit[np.isin(hashes[hit], runs)]
                owner = np.searchsorted(words.offsets, first[hit], side="right") - 1
                found = candidates(hashes[hit], first[hit] - words.offsets[owner], owner)
                rows = []
                for doc in np.unique(found[:, 0]):
                    begin = words.offsets[doc]
                    own = words.hashes[begin : words.offsets[doc + 1]]
                    for _, n, template, a, b in matches(own, found[found[:, 0] == doc, 1:]):
                        start, end = int(words.starts[begin + a]), int(words.ends[begin + b])
                        rows.append((doc, names[template], n / len(bodies[template]), start, end))
                if not rows:
                    continue
                doc, license_, coverage, start, end = map(list, zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(doc)),
                        pa.array(license_),
                        pa.array(coverage),
                        pa.array(np.array(start) - words.texts[doc], pa.int64()),
                        pa.array(np.array(end) - words.texts[doc], pa.int64()),
                        pa.array([words.data[a:b].tobytes().decode() for a, b in zip(start, end, strict=True)]),
                    ],
                    names=["doc_id", "license", "coverage", "start", "end", "passage"],
                )

    key = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        over, f"doc_id {key}, license string, coverage double, start long, end long, passage string"
    )
