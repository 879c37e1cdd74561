"""Turns raw documents into packed training sequences.

Low-quality texts go first, then all but one of each group of near duplicates,
then documents that contain benchmark passages.  Personal data in what is left
is replaced by its kind, and the texts are tokenised and packed.  Each stage
reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import decontamination, near_duplicates, packing, personal_data, quality, queries
from roadpulse.session import new_run_dir


def _apart(docs: DataFrame) -> DataFrame:
    """The id and text, and all other columns in one, so their names cannot clash with results."""
    others = [docs[c] for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def _together(rows: DataFrame, like: DataFrame) -> DataFrame:
    return rows.select(*(F.col(c if c in ("doc_id", "text") else f"_others.`{c}`").alias(c) for c in like.columns))


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = quality.score_quality(_apart(docs), queries.quality_model(docs, tables))
    return _together(scored.filter("score >= 0.3"), docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; a missing id counts as the largest."""
    # Several texts may share an id, so rows are told apart by both.
    rows = _apart(docs).withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates.near_duplicate_components(rows, "_row").select(
        F.col("doc_id").alias("_row"), "component_id").distinct()
    first = rows.select("_row", "doc_id").distinct().join(groups, "_row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row")).alias("first"))
    return _together(rows.join(first.select("first._row"), "_row", "left_semi").dropDuplicates(["_row"]), docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that do not consist of benchmark passages to a twentieth or more."""
    benchmark = spark.read.parquet(f"{tables.rstrip('/')}/benchmark.parquet")
    found = decontamination.find_benchmark(_apart(docs), benchmark)
    return _together(found.filter(~queries.is_contaminated()), docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, personal data replaced by its kind, and n_chars to match."""
    clean = _together(personal_data.redact(personal_data.find_personal_data(_apart(docs))), docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token sequences for training, one row per piece of a document."""
    return packing.pack_documents(docs, packing.default_tokenizer_file())


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    rows = spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, rows, tables).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
