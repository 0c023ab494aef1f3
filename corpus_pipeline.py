"""From raw documents to token ids: the stages of preparing a training corpus.

Each stage takes a session, the documents the stage before it kept, and the folder of the
corpus tables. Its result is written and read back before the next stage starts, so a lost
executor costs one stage at most. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm import bpe, mixing, near_duplicates, quality, repeats
from offerlake.llm.tables import stored, word_count


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that a quality rule rejects."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, the one with the smallest id, of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that stand in several places; documents of which nothing is left go."""
    cut = repeats.remove_repeats(docs)
    left = cut.where(F.length("kept") > 0)
    columns = [F.col("kept").alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns]
    left = left.select(*columns)
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and samples documents so that the sources meet their target weights.

    Documents with much markup are sampled less.
    """
    words = word_count(F.col("text"))
    weight = mixing.markup_weight(quality.symbol_count(F.col("text")), words)
    return mixing.repeat_rows(mixing.mix_sources(docs, words, weight))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens and ids."""
    return bpe.encode(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
