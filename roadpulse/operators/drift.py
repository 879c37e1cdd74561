"""How far categories have moved between two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _shares(rows: DataFrame, inputs: list[str], by: list[str], name: str) -> DataFrame:
    """(by, input, value, share): the share of the rows that have each value of each input; null is a value too."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("input"), F.col(c).cast("string").alias("value")) for c in inputs]))
    counted = rows.select(*by, pairs.alias("p")).groupBy(*by, "p.input", "p.value").agg(F.count("*").alias("n"))
    totals = counted.groupBy(*by, "input").agg(F.sum("n").alias("rows"))
    return counted.join(totals, [*by, "input"]).select(
        *by, "input", F.struct("value").alias("value"), (F.col("n") / F.col("rows")).alias(name), "rows")


def category_drift(rows: DataFrame, reference: DataFrame, inputs: list[str], by: str) -> DataFrame:
    """(by, input, rows, distance, unseen_share) per group of rows and categorical input.

    ``distance`` is half the sum of the differences between the shares of each value in the group and in the
    reference: 0 for equal shares, 1 if no value is in both.  ``unseen_share`` is the share of rows whose
    value the reference lacks.  Both are null if the reference is empty.
    """
    known = _shares(reference, inputs, [], "before").drop("rows")
    now = _shares(rows, inputs, [by], "now").join(known, ["input", "value"], "left")
    before = F.coalesce("before", F.lit(0.0))
    # Values that only the reference has add what their shares are short of one.
    only_known = 1 - F.sum(before)
    found = now.groupBy(by, "input").agg(
        F.first("rows").alias("rows"), ((F.sum(F.abs(F.col("now") - before)) + only_known) / 2).alias("distance"),
        F.sum(F.when(F.col("before").isNull(), F.col("now")).otherwise(0.0)).alias("unseen_share"))
    empty = F.lit(reference.limit(1).agg(F.count("*") == 0).scalar())
    return found.select(by, "input", "rows", *[
        F.when(~empty, F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))).alias(c) for c in ("distance", "unseen_share")])
