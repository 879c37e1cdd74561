"""Durations of incidents that may still be open, and how well a model orders them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.timeparse import hours_between
from roadpulse.operators.stats import running_totals

MAX_HOURS = 24.0
_BITS = 20


def known_durations(rows: DataFrame, max_hours: float = MAX_HOURS) -> DataFrame:
    """Adds ``hours`` and ``cleared``; incidents whose duration nothing reliable tells are left out.

    A cleared incident took ``hours``.  An open one lasts longer than ``hours``, from its start to its
    latest update, which counts as ``max_hours`` at most.
    """
    seen = hours_between(F.col("modified_datetime"), F.col("start_datetime"))
    is_open = (F.col("status") == "active") & F.col("closed_datetime").isNull() & (seen > 0)
    hours = F.when(F.col("has_valid_clearance"), F.col("clearance_time_hr")).when(
        is_open, F.least(seen, F.lit(max_hours)))
    return rows.withColumns({"hours": hours, "cleared": F.col("has_valid_clearance")}).filter("hours is not null")


def concordance(rows: DataFrame, expected: Column, hours: str = "hours", cleared: str = "cleared") -> DataFrame:
    """One row: how often a model expects the longer duration for the incident that took longer.

    It counts all pairs of an incident cleared after some hours and another known to take longer;
    expectations equal to a millionth of their range count half; null without pairs.

    No pairs are built.  The greater of two numbers has a one where the other has a zero, in the first
    bit that differs.  So for each bit, rows that agree before it are sorted by duration, and running
    totals tell how many ones last longer than each zero.
    """
    ends = rows.agg(F.struct(F.min(expected).alias("low"), F.max(expected).alias("high"))).scalar()
    steps = F.coalesce(F.try_divide(expected - ends["low"], ends["high"] - ends["low"]), F.lit(0.0)) * (2 ** _BITS - 1)
    value, one, zero = F.col("value"), F.lit(1).cast("long"), F.lit(0).cast("long")

    def group(kind: str, prefix: Column, shorter: Column, longer: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), prefix.alias("prefix"), shorter.alias("shorter"), longer.alias("longer"))

    groups = [group("all", zero, one, one), group("equal", value, one, one)]
    for bit in range(_BITS):
        is_one = F.floor(value / 2 ** bit) % 2
        groups.append(group(f"bit {bit}", F.floor(value / 2 ** (bit + 1)), 1 - is_one, is_one))
    placed = rows.select(F.col(hours).alias("hours"), F.col(cleared).cast("int").alias("cleared"),
                         F.floor(steps).alias("value")).select("hours", "cleared", F.explode(F.array(*groups)).alias("g"))
    counted = placed.groupBy("g.kind", "g.prefix", "hours", "cleared").agg(
        F.sum(F.col("g.shorter") * F.col("cleared")).alias("shorter"), F.sum("g.longer").alias("longer"))
    # An open incident outlasts one that was cleared after the same hours.
    order = ["kind", "prefix", F.col("hours").desc(), "cleared"]
    longer = (F.col("cum_longer") - F.col("longer")).cast("double")
    pairs = running_totals(counted, order, ["longer"]).groupBy("kind", "prefix").agg(
        (F.sum(F.col("shorter") * longer) - F.sum("shorter") * F.min(longer)).alias("pairs"))

    def of(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("pairs")).otherwise(0.0))

    kind = F.col("kind")
    return pairs.agg(F.try_divide(of(kind.startswith("bit")) + of(kind == "equal") / 2, of(kind == "all")).alias("concordance"))
