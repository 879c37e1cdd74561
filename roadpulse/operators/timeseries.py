"""Time-ordered operators: gap-free daily series, trailing-window counts,
repeat detection and burst grouping.

A window partitioned only by a key would put all rows of a hot key (one
police station holds a tenth of all incidents, one default grid sector may
hold far more) into one task.  These operators partition by (key, time
bucket) instead and carry what crosses a bucket edge through a small
per-(key, bucket) table, whose own per-key window is bounded by the number
of buckets, not the number of rows.

Trailing counts use prefix counts: with C(x) = number of rows of the key
strictly before x, the rows in [t - L, t) number C(t) - C(t - L).  C is
evaluated at every row time and at every probe time t - L in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.timeparse import utc_date

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def _bucketed(df: DataFrame, bucket_micros: int) -> DataFrame:
    return df.withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_micros)))


def prior_counts(df: DataFrame, key: str, ts: str, id_col: str, length_micros: int,
                 bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """(id, key, prior) with prior = rows of the same key starting in [t - L, t).

    Rows at exactly t are not counted, nor the row itself.  Rows with a null
    key or time get no count (they are returned with prior 0 only when both
    are present).
    """
    base = df.select(F.col(id_col).alias("_id"), F.col(key).alias("_key"),
                     F.unix_micros(F.col(ts)).alias("_t"))
    real = base.withColumn("_real", F.lit(1)).withColumn("_probe", F.lit(False))
    probe = base.withColumn("_t", F.col("_t") - F.lit(length_micros)) \
        .withColumn("_real", F.lit(0)).withColumn("_probe", F.lit(True))
    u = _bucketed(real.unionByName(probe), bucket_micros)
    buckets = u.groupBy("_key", "_b").agg(F.sum("_real").alias("_c"))
    wb = Window.partitionBy("_key").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_before", F.coalesce(F.sum("_c").over(wb), F.lit(0)))
    wt = Window.partitionBy("_key", "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    u = u.withColumn("_lt", F.coalesce(F.sum("_real").over(wt), F.lit(0)))
    u = u.join(buckets.select("_key", "_b", "_before"), ["_key", "_b"])
    u = u.withColumn("_C", F.col("_before") + F.col("_lt"))
    per_id = u.groupBy("_id", "_key").agg(
        (F.sum(F.when(~F.col("_probe"), F.col("_C"))) - F.sum(F.when(F.col("_probe"), F.col("_C"))))
        .cast("bigint").alias("prior"))
    return per_id.withColumnRenamed("_id", id_col).withColumnRenamed("_key", key)


def previous_time(df: DataFrame, key: str, ts: str, id_col: str,
                  bucket_micros: int = DAY_MICROS) -> DataFrame:
    """(id, previous) = latest earlier time of the same key, any distance back."""
    base = df.select(F.col(id_col).alias("_id"), F.col(key).alias("_key"),
                     F.unix_micros(F.col(ts)).alias("_t"))
    u = _bucketed(base, bucket_micros)
    buckets = u.groupBy("_key", "_b").agg(F.max("_t").alias("_m"))
    wb = Window.partitionBy("_key").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_prev_b", F.max("_m").over(wb))
    wt = Window.partitionBy("_key", "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    u = u.withColumn("_prev_in", F.max("_t").over(wt))
    u = u.join(buckets.select("_key", "_b", "_prev_b"), ["_key", "_b"])
    return u.select(F.col("_id").alias(id_col),
                    F.coalesce("_prev_in", "_prev_b").alias("_prev_micros"),
                    F.col("_t").alias("_t_micros"))


def station_rolling_workload(history: DataFrame, days: int = 7) -> DataFrame:
    counts = prior_counts(history.filter(F.col("start_datetime").isNotNull()),
                          "police_station", "start_datetime", "id", days * DAY_MICROS)
    return history.select("id", "police_station", "start_datetime").join(
        counts.select("id", F.col("prior").alias("prior_7d_count")), "id", "left").select(
        "id", "police_station", "start_datetime",
        F.coalesce("prior_7d_count", F.lit(0)).cast("bigint").alias("prior_7d_count"))


def repeat_location_incidents(history: DataFrame, hours: int = 24) -> DataFrame:
    counts = prior_counts(history, "geo_sector", "start_datetime", "id", hours * HOUR_MICROS)
    prev = previous_time(history, "geo_sector", "start_datetime", "id")
    out = history.select("id", "geo_sector").join(counts.select("id", "prior"), "id", "left") \
        .join(prev, "id", "left")
    prior = F.coalesce("prior", F.lit(0)).cast("bigint")
    return out.select(
        "id", "geo_sector", prior.alias("prior_24h_same_sector"), (prior > 0).alias("is_repeat"),
        ((F.col("_t_micros") - F.col("_prev_micros")) / F.lit(float(HOUR_MICROS)))
        .alias("hours_since_previous"))


def corridor_incident_bursts(history: DataFrame, gap_minutes: int = 30,
                             excluded=("Non-corridor", "Unknown"),
                             bucket_micros: int = DAY_MICROS) -> DataFrame:
    """Bursts of a corridor's incidents separated by quiet gaps > ``gap_minutes``.

    Rows are ordered by (start, id).  The previous row and the latest burst
    start both cross bucket edges through the per-(corridor, bucket) table.
    """
    gap = gap_minutes * 60 * 1_000_000
    df = history.filter(~F.col("corridor").isin(*excluded) & F.col("start_datetime").isNotNull())
    u = df.select("corridor", "id", F.unix_micros("start_datetime").alias("_t"),
                  F.col("requires_road_closure").cast("int").alias("_y"))
    u = _bucketed(u, bucket_micros)
    w = Window.partitionBy("corridor", "_b").orderBy("_t", "id")
    u = u.withColumn("_prev_in", F.lag("_t").over(w))
    last_b = u.groupBy("corridor", "_b").agg(F.max("_t").alias("_m"))
    wb = Window.partitionBy("corridor").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    last_b = last_b.withColumn("_prev_b", F.max("_m").over(wb))
    u = u.join(last_b.select("corridor", "_b", "_prev_b"), ["corridor", "_b"])
    prev = F.coalesce("_prev_in", "_prev_b")
    u = u.withColumn("_starts", prev.isNull() | ((F.col("_t") - prev) > gap))
    marker = F.when(F.col("_starts"), F.struct(F.col("_t").alias("t"), F.col("id").alias("id")))
    wr = w.rowsBetween(Window.unboundedPreceding, 0)
    u = u.withColumn("_burst_in", F.max(marker).over(wr))
    first_b = u.groupBy("corridor", "_b").agg(F.max(marker).alias("_mk"))
    first_b = first_b.withColumn("_burst_b", F.max("_mk").over(wb))
    u = u.join(first_b.select("corridor", "_b", "_burst_b"), ["corridor", "_b"])
    u = u.withColumn("_burst", F.coalesce("_burst_in", "_burst_b"))
    agg = u.groupBy("corridor", F.col("_burst.id").alias("first_id")).agg(
        F.min("_t").alias("_s"), F.max("_t").alias("_e"),
        F.count(F.lit(1)).cast("bigint").alias("incident_count"),
        F.sum("_y").cast("bigint").alias("closure_count"))
    return agg.select("corridor", F.timestamp_micros("_s").alias("burst_start"),
                      F.timestamp_micros("_e").alias("burst_end"), "incident_count",
                      "closure_count", "first_id")


def corridor_daily_series(history: DataFrame, window_days: int = 7) -> DataFrame:
    """Dense (corridor, day) series with a trailing ``window_days`` total.

    The dense grid is corridors x days, bounded by the vocabulary and the
    calendar; each corridor's days are generated with ``sequence``.
    """
    df = history.select("corridor", utc_date(F.col("start_datetime")).alias("day"),
                        "requires_road_closure")
    agg = df.groupBy("corridor", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("incident_count"),
        F.count_if("requires_road_closure").cast("bigint").alias("closure_count"))
    lo = agg.agg(F.min("day")).scalar()
    hi = agg.agg(F.max("day")).scalar()
    grid = agg.select("corridor").distinct().select(
        "corridor", F.explode(F.sequence(lo, hi)).alias("day"))
    full = grid.join(agg, ["corridor", "day"], "left").select(
        "corridor", "day", F.coalesce("incident_count", F.lit(0)).cast("bigint").alias("incident_count"),
        F.coalesce("closure_count", F.lit(0)).cast("bigint").alias("closure_count"))
    w = Window.partitionBy("corridor").orderBy("day").rowsBetween(-(window_days - 1), 0)
    return full.withColumn("rolling_7d_count", F.sum("incident_count").over(w).cast("bigint"))
