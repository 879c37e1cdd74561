"""Misspelt category texts and the usual spellings that they stand for.

Texts up to two edits apart become equal when at most two characters are left out of
each.  So every different spelling is joined on what is left of it, and only pairs that
meet are compared.  The numbers of rows say which of two spellings is usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.session import path_exists, work_root

EDITS, MIN_RATIO = 2, 10
MAP_DDL = "spelling string, canonical string, saved_at timestamp"


def _shortened(texts: Column) -> Column:
    """The texts, and each of them less any one character."""
    def without_one(text):
        places = F.filter(F.sequence(F.lit(0), F.length(text)), lambda at: at > 0)
        return F.transform(places, lambda at: F.concat(F.substring(text, F.lit(1), at - 1),
                                                       F.substring(text, at + 1, F.length(text))))
    return F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, without_one))))


def find_synonyms(rows: DataFrame, column: str, min_ratio: int = MIN_RATIO) -> DataFrame:
    """(spelling, rows, canonical) of every different text in a column; null and empty ones are left out.

    A spelling stands for the most frequent one at most two edits away that has ``min_ratio``
    times its rows (ties: the smallest text), and so on to the end of the chain.
    """
    if min_ratio <= 1:
        raise ValueError("a usual spelling needs more rows than its variants")
    work_root(rows.sparkSession)
    known = rows.filter(F.length(column) > 0).groupBy(F.col(column).alias("spelling")).agg(
        F.count("*").alias("rows")).checkpoint()
    left = F.array("spelling")
    for _ in range(EDITS):
        left = _shortened(left)
    keyed = known.select("spelling", "rows", F.explode(left).alias("left"))
    usual = keyed.select("left", F.col("spelling").alias("other"), F.col("rows").alias("other_rows"))
    close = (F.col("other_rows") >= min_ratio * F.col("rows")) & (F.levenshtein("spelling", "other") <= EDITS)
    steps = keyed.join(usual, "left").filter(close).groupBy("spelling").agg(
        F.min(F.struct(-F.col("other_rows"), "other"))["other"].alias("canonical")).checkpoint()
    further = steps.select(F.col("spelling").alias("canonical"), F.col("canonical").alias("next"))
    while True:
        moved = steps.join(further, "canonical", "left").select(
            "spelling", F.coalesce("next", "canonical").alias("canonical"), F.col("next").isNotNull().alias("moved")).checkpoint()
        steps = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return known.join(steps, "spelling", "left").select(
                "spelling", "rows", F.coalesce("canonical", "spelling").alias("canonical"))


class SynonymMap:
    """A saved map of spellings with a table of found entries and one that users edit.

    The newest entry of a spelling counts, and an entry of a user before any found one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _add(self, table: str, entries: DataFrame) -> None:
        entries.select("spelling", "canonical", F.current_timestamp().alias("saved_at")).write.mode("append").parquet(
            f"{self.path}/{table}")

    def save_found(self, synonyms: DataFrame) -> None:
        self._add("found", synonyms)

    def set(self, entries: dict[str, str]) -> None:
        """Let spellings stand for others, whatever is found; one that stands for itself stays."""
        self._add("edited", self.spark.createDataFrame(list(entries.items()), "spelling string, canonical string"))

    def read(self) -> DataFrame:
        tables = [(t, f"{self.path}/{t}") for t in ("found", "edited")]
        entries = self.spark.createDataFrame([], f"{MAP_DDL}, edited boolean")
        for table, path in tables:
            if path_exists(self.spark, path):
                entries = entries.unionByName(self.spark.read.schema(MAP_DDL).parquet(path).withColumn(
                    "edited", F.lit(table == "edited")))
        return entries.groupBy("spelling").agg(F.max_by("canonical", F.struct("edited", "saved_at")).alias("canonical"))

    def apply(self, rows: DataFrame, column: str = "event_cause") -> DataFrame:
        """Rows with the usual spelling in ``column``; others keep theirs."""
        found = self.read().filter("spelling != canonical").select(
            F.col("spelling").alias(column), F.col("canonical").alias("_canonical"))
        order = rows.columns
        return rows.join(found, column, "left").withColumn(column, F.coalesce("_canonical", column)).select(*order)
