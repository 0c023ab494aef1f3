"""Rule-based quality filtering as a short-circuit cascade.

Rules differ in cost and in how much they reject. Both are estimated on a sample, and
the rules run in the order of rejection per cost, so that most rejected documents never
reach an expensive rule. The order changes the work and which rule is named as the
reason, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.tables import SPACE, WORD, word_count

#: Rows of the sample on which the cascade estimates costs and selectivities.
SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class Rule:
    """A named condition over columns of the table; true rejects the row, null keeps it."""

    name: str
    rejects: Column


def symbol_count(text: Column) -> Column:
    """Markup and list characters in a text."""
    return F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long")


def word_chars(text: Column) -> Column:
    """Code points inside words."""
    return F.coalesce(F.char_length(text) - F.regexp_count(text, F.lit(SPACE)), F.lit(0)).cast("long")


def lines_with_words(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    lines = lines_with_words(text)
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with value evaluated once, however often use names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(text: Column) -> Column:
    """Words in three-word windows that the text holds twice or more.

    Windows are sorted by their hash, so that equal ones are neighbours; the cost is
    n log n for a text of n words.
    """

    def windows(words: Column) -> Column:
        hashed = F.transform(
            words, lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))
        )
        return F.sort_array(F.slice(hashed, 1, F.greatest(F.size(words) - 2, F.lit(0))))

    def covered(ordered: Column) -> Column:
        neighbours = F.zip_with(
            ordered,
            F.slice(ordered, 2, F.size(ordered)),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
        )
        starts = F.array_distinct(F.flatten(F.array_compact(neighbours)))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"({WORD})"))
    return _bound(_bound(words, windows), covered).cast("long")


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by rejected rows per second on the first rows of docs, highest first.

    Each rule is timed on its own, without what a rule that does nothing takes. The first
    rows come from as few partitions as hold them. The sample only sets the order of
    evaluation. On an empty table the given order stays.
    """

    def run(rejects: Column) -> tuple[float, int]:
        seconds = []
        for _ in range(2):  # the first run also compiles the plan
            began = time.monotonic()
            verdicts = docs.select(F.coalesce(rejects, F.lit(False))).take(sample_rows)
            seconds.append(time.monotonic() - began)
        return min(seconds), sum(row[0] for row in verdicts)

    if not docs.take(1):
        return list(rules)
    idle, _ = run(F.lit(False))
    worth = {}
    for rule in rules:
        seconds, rejected = run(rule.rejects)
        worth[rule.name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def first_rejection(rules: Sequence[Rule]) -> Column:
    """The name of the first rule that rejects a row; null if none does.

    A CASE expression stops at the first true branch, so later rules aren't evaluated.
    """
    verdict = F.when(rules[0].rejects, F.lit(rules[0].name))
    for rule in rules[1:]:
        verdict = verdict.when(rule.rejects, F.lit(rule.name))
    return verdict


def text_rules(text: Column, words: Column, chars: Column) -> list[Rule]:
    """The rules on symbols, line repeats, word lengths and capitals.

    words and chars are the text's word_count and word_chars, which several rules compare.
    An empty or null text passes all of them.
    """
    return [
        Rule("symbols", symbol_count(text) * 10 > words * 3),
        Rule("repeated lines", repeated_lines(text) * 2 > F.size(lines_with_words(text))),
        Rule("short words", chars < words * 2),
        Rule("long words", chars > words * 15),
        Rule("capitals", F.regexp_count(text, F.lit(r"\p{Lu}")) * 2 > chars),
    ]


def with_verdict(docs: DataFrame, text: str = "text", min_words: int = 50, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Each row of docs with the rule that rejects it.

    Next to text_rules, a text of fewer than min_words words is rejected (so also an empty
    or null one), and one with more than half of its words in repeated three-word windows.
    Returns doc (a struct of the whole row) and rejected_by string, null for kept rows.
    """
    body = F.col("doc").getField(text)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    rows = rows.select("doc", word_count(body).alias("words"), word_chars(body).alias("chars"))
    rules = [
        Rule("few words", F.col("words") < min_words),
        *text_rules(body, F.col("words"), F.col("chars")),
        Rule("repeated words", repeated_words(body) * 2 > F.col("words")),
    ]
    return rows.select("doc", first_rejection(order_rules(rows, rules, sample_rows)).alias("rejected_by"))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of docs that no rule rejects."""
    return with_verdict(docs, text).where("rejected_by is null").select("doc.*")


def document_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The counts behind the rules for every document, with the verdict of the whole cascade.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long),
    base_failed, kept (boolean) and rejected_by (string). A null text counts as empty.
    """
    body = F.col("text")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = rows.select("doc_id", "text", word_count(body).alias("n_words"), word_chars(body).alias("word_chars"))
    rules = order_rules(rows, text_rules(body, F.col("n_words"), F.col("word_chars")))
    rows = rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        symbol_count(body).alias("n_symbols"),
        repeated_lines(body).alias("n_dup_lines"),
        repeated_words(body).alias("n_repeat_words"),
        first_rejection(rules).alias("cheap"),
    )
    base = F.when(F.col("n_words") < 50, "few words").when(
        F.col("n_repeat_words") * 2 > F.col("n_words"), "repeated words"
    )
    return rows.withColumn("base", base).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.col("base").isNotNull().alias("base_failed"),
        F.coalesce("base", "cheap").isNull().alias("kept"),
        F.coalesce("base", "cheap").alias("rejected_by"),
    )
