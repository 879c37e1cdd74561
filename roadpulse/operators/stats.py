"""Exact group percentiles without holding a group in one task.

``F.percentile`` gathers every value of a group into one aggregation buffer,
so one hot group (or a global median) lands whole in one task.  Here equal
values are counted first, which leaves one row for a value however often it
occurs.  Those rows are range-partitioned by (group, value), so a hot group is
spread over many partitions; the positions that a value takes inside its group
come from running counts inside its partition plus the counts of the earlier
partitions (a small table).  A percentile lies between the values at the two
positions around ``(n - 1) * p``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.session import work_root

_LOW_BITS = (1 << 33) - 1
_BIN_BITS = 12


def exact_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                      probs: dict[str, float], partitions: int | None = None) -> DataFrame:
    """Per group: ``n`` and one column per entry of ``probs`` (name -> p).

    Rows with a null value are ignored.  Groups without values get no row.
    Group keys must be non-null (callers coalesce or filter them).
    Linear interpolation between the values at floor and ceil of (n-1)*p,
    which gives the mean of the two middle values for an even-count median.
    """
    work_root(df.sparkSession)
    g = list(group_cols)
    ordered = value_counts(df, g, value_col, partitions).checkpoint(eager=True)
    parts = ordered.groupBy("_pid", *g).agg(F.sum("_c").alias("_in_part"))
    group = Window.partitionBy(*g)
    earlier = group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumns({"_offset": F.coalesce(F.sum("_in_part").over(earlier), F.lit(0)),
                               "n": F.sum("_in_part").over(group)})
    so_far = Window.partitionBy("_pid", *g).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    placed = ordered.withColumn("_upto", F.sum("_c").over(so_far)).join(parts, ["_pid", *g])
    end = F.col("_offset") + F.col("_upto")

    def value_at(position: Column) -> Column:
        return F.max(F.when((position < end) & (position >= end - F.col("_c")), F.col("_v")))

    def exact_position(p: float) -> Column:
        return (F.col("n") - 1) * F.lit(float(p))

    ends = placed.groupBy(*g, "n").agg(*[
        value_at(cut(exact_position(p))).alias(f"_{side}_{name}")
        for name, p in probs.items() for side, cut in (("lo", F.floor), ("hi", F.ceil))])
    return ends.select(*g, F.col("n").cast("bigint").alias("n"), *[
        (F.col(f"_lo_{name}") + (exact_position(p) - F.floor(exact_position(p)))
         * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}"))).alias(name) for name, p in probs.items()])


def value_counts(df: DataFrame, group_cols: list[str], value_col: str, partitions: int | None = None
                 ) -> DataFrame:
    """Distinct non-null values ``_v`` per group with their counts ``_c``, dealt by range into parts ``_pid``."""
    nparts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull()).groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c"))
    return counts.repartitionByRange(nparts, *group_cols, "_v").withColumn("_pid", F.spark_partition_id())


def ordered_positions(df: DataFrame, order_cols: list, name: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based global position in the given order without a one-task window.

    The rows are range-partitioned and sorted on the order columns; a row's
    position is the number of rows in earlier partitions (a table with one
    row per partition) plus its index inside its own partition.  The order
    columns must identify rows uniquely for the position to be deterministic.
    """
    spark = df.sparkSession
    work_root(spark)
    nparts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(nparts, *order_cols).sortWithinPartitions(*order_cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))))
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_idx").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the window input is bounded by the partition count.
    counts = counts.withColumn("_offset", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    out = ordered.join(F.broadcast(counts.select("_pid", "_offset", "_first")), "_pid")
    pos = (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("bigint")
    return out.withColumn(name, pos).drop("_pid", "_idx", "_offset", "_first")


def running_totals(df: DataFrame, order_cols: list, value_cols: list[str],
                   partitions: int | None = None) -> DataFrame:
    """Inclusive running sums of ``value_cols`` in a global order, without a one-task window.

    Range partitioning spreads the rows; sums within a partition come from a
    window partitioned by partition id, and the totals of earlier partitions
    (one row per partition) are added as offsets.
    """
    spark = df.sparkSession
    work_root(spark)
    nparts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(nparts, *order_cols).sortWithinPartitions(*order_cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_idx", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    totals = ordered.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    w_parts = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count.
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{c}").over(w_parts), F.lit(0))
                                      .alias(f"_o_{c}") for c in value_cols])
    w_in = Window.partitionBy("_pid").orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    out = ordered.join(F.broadcast(offsets), "_pid")
    for c in value_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_o_{c}") + F.sum(c).over(w_in))
    return out.drop("_pid", "_idx", *[f"_o_{c}" for c in value_cols])


def kth_cutoffs(df: DataFrame, group_cols: list[str], value_col: str, shares: list[float]) -> DataFrame:
    """Per group: ``cutoffs``, for each share the smallest value that this part of the group's values does not exceed.

    For evenly spread 64-bit values such as hashes.  They are counted by their upper bits, and only the
    few values that share these bits with a cut-off are put in order.
    """
    g = list(group_cols)
    values = df.select(*g, F.col(value_col).alias("_v"), F.shiftright(value_col, 64 - _BIN_BITS).alias("_bin"))
    bins = values.groupBy(*g, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    group = Window.partitionBy(*g)  # 2 ** _BIN_BITS rows at most
    bins = bins.withColumns({"_n": F.sum("_c").over(group), "_upto": F.sum("_c").over(group.orderBy("_bin"))})
    wanted = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.greatest(
        F.lit(1), F.ceil(F.lit(float(s)) * F.col("_n"))).alias("rank")) for i, s in enumerate(shares)]))
    hit = bins.select("*", wanted.alias("_w")).filter(
        (F.col("_w.rank") <= F.col("_upto")) & (F.col("_w.rank") > F.col("_upto") - F.col("_c"))).select(
        *g, "_bin", F.col("_w.i").alias("_i"), (F.col("_w.rank") - F.col("_upto") + F.col("_c")).cast("int").alias("_k"))
    near = values.join(F.broadcast(hit), [*g, "_bin"]).groupBy(*g, "_i", "_k").agg(
        F.sort_array(F.collect_list("_v")).alias("_vs"))
    # Rounded to a double, as percentile_approx does: ids stay in the parts that it once dealt them to.
    cutoff = F.element_at("_vs", F.col("_k")).cast("double").cast("bigint")
    cutoffs = F.array_sort(F.collect_list(F.struct("_i", cutoff.alias("cutoff"))))
    return near.groupBy(*g).agg(cutoffs["cutoff"].alias("cutoffs"))
