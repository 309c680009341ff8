"""The corpus operators over the tables of a folder: ``documents`` and ``benchmark``.

Every job takes ``(spark, folder)`` and returns one row per document or piece of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.boilerplate import drop_boilerplate
from fraudlens.llm.contamination import benchmark_overlap
from fraudlens.llm.language import identify_language, learn_languages
from fraudlens.llm.likelihood import score_documents, train_network
from fraudlens.llm.near_duplicates import near_duplicates
from fraudlens.llm.outliers import quality_outliers
from fraudlens.llm.packing import pack_lengths
from fraudlens.llm.personal_data import KINDS, find_personal_data
from fraudlens.llm.sharding import ring_shards
from fraudlens.llm.token_store import read_checksums, write_tokens
from fraudlens.llm.toxicity import learn_toxicity, score_toxicity
from fraudlens.session import load_table, new_work_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "documents")


def held_out() -> Column:
    """A fifth of all documents, by their ids, whose labels no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: which copies to keep once."""
    return near_duplicates(documents(spark, folder))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = benchmark_overlap(documents(spark, folder), load_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    cleaned = drop_boilerplate(documents(spark, folder))
    return cleaned.select("doc_id", "source", "n_dropped_lines", "text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place, in 16 shards of equal counts."""
    return ring_shards(documents(spark, folder), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, folder)
    filters = learn_languages(docs.where(~held_out()))
    found = identify_language(docs, filters)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and place of every piece of every document."""
    return pack_lengths(documents(spark, folder))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to a new store and report what it holds."""
    path = new_work_dir(spark, "tokens")
    write_tokens(documents(spark, folder), path)
    return read_checksums(spark, path)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the text statistics of their language and source."""
    return quality_outliers(documents(spark, folder))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers."""
    found = find_personal_data(documents(spark, folder))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    in_order = F.sort_array(F.transform(F.concat("base", "added"), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return found.select("doc_id", *map(number, range(len(KINDS))), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(in_order).alias("spans"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How well every document follows from a language model of the whole corpus."""
    docs = documents(spark, folder)
    return score_documents(docs, train_network(docs))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic, learned from four fifths of the labelled ones."""
    docs = documents(spark, folder)
    labels = load_table(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    learned = docs.where(~held_out()).select("doc_id", "text").join(labels, "doc_id")
    return score_toxicity(docs, learn_toxicity(learned)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
