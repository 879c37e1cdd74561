"""Jobs that apply the corpus operators to the tables of a folder.

Each job covers its whole table and returns small columns: ids, counts, spans
and digests of the texts that the operator makes.  The operators themselves
return the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import (decontamination, main_text, near_duplicates, packing, passages, personal_data, quality, rules,
                           sharding, simhash, suffixes, whitening)


def _read(spark: SparkSession, tables: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet").select(*columns)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain benchmark passages: words hit, items found, and a verdict.

    A document counts as contaminated if benchmark passages make up a twentieth of it.
    """
    found = decontamination.find_benchmark(_read(spark, tables, "documents", "doc_id", "text"),
                                           _read(spark, tables, "benchmark", "item_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))


def is_contaminated():
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as pieces of 2048-token training sequences, with a checksum of their tokens."""
    pieces = packing.pack_documents(_read(spark, tables, "documents", "doc_id", "text"),
                                    packing.default_tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def rule_filtered_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    docs = rules.text_statistics(_read(spark, tables, "documents", "doc_id", "text"))
    checks = rules.default_rules()
    judged = rules.filter_by_rules(docs, checks, rules.order_by_yield(docs, checks))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every document, in code points."""
    found = personal_data.find_personal_data(_read(spark, tables, "documents", "doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def strict(*kinds):
        return F.filter("spans", lambda s: s["votes"].isNull() & s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(strict(k)).cast("long").alias(f"n_{k}") for k in personal_data.BASE_KINDS),
        F.sha2(listed(strict(*personal_data.BASE_KINDS)).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.extract_main_text(_read(spark, tables, "pages", "page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


HELD_OUT_FOLDS = 5


def is_held_out(doc_id: str = "doc_id"):
    """Every fifth document by checksum of its id; its label is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def quality_model(docs: DataFrame, tables: str) -> quality.AdditiveModel:
    """Trained on the labels of all documents that are not held out."""
    return quality.train(docs, _read(docs.sparkSession, tables, "labels", "doc_id", "quality"), ~is_held_out())


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document by a model trained on the labelled ones."""
    docs = _read(spark, tables, "documents", "doc_id", "text")
    scored = quality.score_quality(docs, quality_model(docs, tables))
    return scored.select("doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def sharded_documents(spark: SparkSession, tables: str, shards: int = 8) -> DataFrame:
    """Shard and place in it of every document, and its shard if there were one more."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = _read(spark, tables, "documents", "doc_id", "text").select(
        "doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), sharding.jump_hash(F.col("doc_id"), shards + 1).alias("grown_shard"))
    return sharding.shard_rows(docs, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document less the passages of 20 words or more that stand earlier in the corpus."""
    kept = passages.remove_repeated_passages(_read(spark, tables, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def documents_without_repeated_substrings(spark: SparkSession, tables: str) -> DataFrame:
    """Every document less the strings of 50 bytes or more that earlier documents hold."""
    kept = suffixes.remove_repeated_substrings(_read(spark, tables, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the smallest id of its group of near duplicates."""
    return near_duplicates.near_duplicate_components(_read(spark, tables, "documents", "doc_id", "text"))


def fingerprint_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its group of close fingerprints."""
    return simhash.group_by_fingerprint(_read(spark, tables, "documents", "doc_id", "text"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding along the four directions of greatest variance, in standard deviations."""
    return whitening.whiten_embeddings(_read(spark, tables, "embeddings", "vec_id", "embedding"))
