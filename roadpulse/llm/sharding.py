"""Consistent placement of rows in shards.

Jump consistent hashing decides a row's shard from its key and the number of
shards alone.  It needs no ring table, spreads keys evenly, and adding a shard
moves rows only into the new one.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.session import work_root

_USUAL_JUMPS = 64


def jump_hash(key: Column, shards: int) -> Column:
    """Shard from 0 to ``shards`` - 1 of a key.  Null keys share one shard.

    Each key walks its own pseudo-random sequence of jumps to ever higher shard
    numbers; the last one below ``shards`` is its shard.  A walk takes about
    ln(shards) jumps; the rare longer one is walked again to its end.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, step: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + F.lit(1.0)) / F.lit(2.0 ** 53)
        onward = F.floor((state["next"] + F.lit(1)) / uniform).cast("long")
        return F.when(state["next"] < shards,
                      F.struct(state["next"].alias("at"), onward.alias("next"))).otherwise(state)

    def walk(jumps: int) -> Column:
        start = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), start, jump)

    usual = walk(min(shards, _USUAL_JUMPS))
    if shards <= _USUAL_JUMPS:
        return usual["at"].cast("int")
    return F.when(usual["next"] >= shards, usual["at"]).otherwise(walk(shards)["at"]).cast("int")


def number_within(df: DataFrame, group: str, slot: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, however few groups there are.

    Rows are numbered inside each input partition, and a small table of row
    counts per partition gives where each partition starts.  The rows are
    checkpointed first, so a lost executor cannot change their numbers.
    """
    work_root(df.sparkSession)
    rows = (df.withColumn("_part", F.spark_partition_id())
            .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(group, "_part").agg(F.count("*").alias("_n"))
               .select(group, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    inside = F.row_number().over(Window.partitionBy("_part", group).orderBy("_row")) - 1
    return (rows.join(offsets, [group, "_part"])
            .withColumn(slot, F.col("_before") + inside).drop("_part", "_row", "_before"))


def shard_rows(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's gapless place in its shard.

    Input columns of these names are replaced.  Rows with equal keys share a
    shard; repeated rows each get a slot; an empty table gives an empty one.
    """
    return number_within(df.drop("slot").withColumn("shard", jump_hash(F.col(key), shards)), "shard")


def write_shards(df: DataFrame, key: str, shards: int, path: str) -> None:
    """Write the rows as Parquet below ``path``, one folder per shard."""
    df.withColumn("shard", jump_hash(F.col(key), shards)).write.partitionBy("shard").parquet(path)
