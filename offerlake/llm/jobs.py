"""Jobs over a folder of corpus tables: each takes a session and the folder, and returns a DataFrame.

The folder holds documents (doc_id, text, lang, source), labels (doc_id, quality, toxic),
embeddings (vec_id, embedding) and conversations (conv_id, turn, role, text) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm import bpe, languages, licenses, mixing, near_duplicates, phrases, prefixes, quality, repeats, sharding, topk, toxicity
from offerlake.llm.tables import SPACE, word_count


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def license_passages(spark: SparkSession, root: str) -> DataFrame:
    """License texts found in the documents, with coverage and place."""
    return licenses.find_licenses(table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted (score of 0.7 or more).

    The model learns from labelled documents that are not held out.
    """
    docs = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").select("doc_id", F.col("toxic").alias("label"))
    labels = labels.where(~toxicity.held_out(F.col("doc_id")))
    scores = toxicity.score(docs, toxicity.train(docs.join(labels, "doc_id")))
    return scores.select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix takes from each document, with sources weighing 5, 2, 1 in turn.

    Documents with much markup are sampled less.
    """
    docs = table(spark, root, "documents").select("doc_id", "source", "text")
    docs = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), quality.symbol_count(F.col("text")).alias("symbols"))
    mixed = mixing.mix_sources(docs, F.col("size"), mixing.markup_weight(F.col("symbols"), F.col("size")))
    return mixed.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents in 16 shards of nearly equal bytes, with equal texts in one shard."""
    body = F.coalesce("text", F.lit(""))
    docs = table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(body) + F.lit(1)).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.xxhash64(body).alias("text"),
    )
    assigned = sharding.assign_shards(docs, 16, F.col("text"), F.col("size"), F.col("doc_id"))
    return assigned.select(
        "doc.doc_id",
        "doc.size",
        "doc.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every 20th vector."""
    vectors = table(spark, root, "embeddings").select("vec_id", topk.quantised(F.col("embedding"), 64).alias("vector"))
    return topk.top_k(vectors, vectors.where("vec_id % 20 = 0"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes they decode to."""
    decoded = bpe.decode(bpe.encode(table(spark, root, "documents")))
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    return quality.document_statistics(table(spark, root, "documents"))


def shingle_components(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.components(table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in repeated passages, and a digest of the others."""
    words = F.regexp_replace("kept", f"{SPACE}+", " ")
    return repeats.remove_repeats(table(spark, root, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score and ambiguous.

    The model learns from documents that have a language and are not held out.
    """
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = toxicity.held_out(F.col("doc_id"))
    found = languages.identify(docs, languages.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def shared_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The trie of conversations that start like the first one of their hundred.

    A conversation takes 0 to 5 turns from there, by the checksum of its id.
    """
    conv_id = F.col("conv_id")
    head = F.crc32(conv_id.cast("string").cast("binary")) % (prefixes.LONGEST_HEAD + 1)
    return prefixes.prefix_trie(table(spark, root, "conversations"), conv_id - conv_id % 100, head)


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most often for their parts."""
    return phrases.mine_phrases(table(spark, root, "documents"))
