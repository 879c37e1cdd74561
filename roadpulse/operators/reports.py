"""Reports over the history table: listings, rankings, badges and profiles.

Top-k reports use ``orderBy(...).limit`` (a ``TakeOrderedAndProject``: each
partition keeps k rows, so nothing unbounded reaches one task) or a
``row_number`` filter over a window partitioned by a small dimension key,
which Spark plans as a per-partition ``WindowGroupLimit``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.numeric import round_half_even
from roadpulse.functions.timeparse import hours_between, utc_month_start
from roadpulse.operators.stats import exact_percentiles

HOTSPOT_DIMENSIONS = ["corridor", "zone", "police_station", "event_cause"]
SENTINEL_CORRIDORS = ("Non-corridor", "Unknown")

LISTING_COLUMNS = ["id", "event_type", "event_cause", "latitude", "longitude", "corridor",
                   "police_station", "zone", "priority", "status", "requires_road_closure",
                   "impact_score", "hotspot_score", "start_datetime"]


def newest_first(df: DataFrame) -> list[Column]:
    return [F.col("start_datetime").desc_nulls_last(), F.col("id").asc()]


def list_incidents(history: DataFrame, status: str | None = None, event_cause: str | None = None,
                   corridor: str | None = None, limit: int = 500) -> DataFrame:
    """Newest history rows matching optional filters; empty means no filter."""
    df = history
    if status:
        df = df.filter(F.col("status") == status)
    if event_cause:
        df = df.filter(F.lower(F.col("event_cause")) == event_cause.lower())
    if corridor:
        df = df.filter(F.col("corridor") == corridor)
    top = df.select(*LISTING_COLUMNS).orderBy(*newest_first(df)).limit(limit)
    w = Window.orderBy(*newest_first(top))
    # The window runs over at most ``limit`` rows.
    return top.select(F.row_number().over(w).cast("int").alias("position"), *LISTING_COLUMNS)


def incident_hotspots(history: DataFrame, top_n: int = 15) -> DataFrame:
    """Busiest values per dimension with closure rate and mean impact.

    One scan: each row is unpivoted into its four (dimension, value) pairs and
    one aggregate counts them; the ranking window then sees only the small
    per-value table.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in HOTSPOT_DIMENSIONS]))
    melted = history.select(pairs.alias("p"), F.col("requires_road_closure").cast("int").alias("y"),
                            "impact_score").select("p.*", "y", "impact_score")
    agg = (melted.filter(F.col("value").isNotNull())
           .groupBy("dimension", "value")
           .agg(F.count(F.lit(1)).cast("bigint").alias("incident_count"),
                F.avg("y").alias("_rate"), F.avg("impact_score").alias("_impact")))
    w = Window.partitionBy("dimension").orderBy(F.col("incident_count").desc(), F.col("value").asc())
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top_n)
    return ranked.select(
        "dimension", "rank", "value", "incident_count",
        round_half_even(F.col("_rate") * 100.0, 1).alias("closure_rate"),
        round_half_even(F.col("_impact"), 1).alias("avg_impact"))


def dashboard_kpis(history: DataFrame, recent: int = 12, high_impact: float = 50.0) -> DataFrame:
    top = history.select("id", "start_datetime", "status", "impact_score").orderBy(
        *newest_first(history)).limit(recent)
    return top.agg(
        F.count(F.lit(1)).cast("int").alias("recent_rows"),
        F.count_if(F.col("status") == "active").cast("int").alias("active_count"),
        F.count_if(F.col("impact_score") >= high_impact).cast("int").alias("high_impact_count"))


def dashboard_leaders(hotspots: DataFrame, top_causes: int = 8, top_corridors: int = 10
                      ) -> DataFrame:
    corridors = hotspots.filter(F.col("dimension") == "corridor")
    named = corridors.filter(~F.col("value").isin(*SENTINEL_CORRIDORS))
    w = Window.orderBy("rank")
    top_corridor = (named.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
                    .select(F.lit("top_corridor").alias("board"), F.lit(1).alias("rank"), "value",
                            "incident_count"))
    causes = (hotspots.filter((F.col("dimension") == "event_cause") & (F.col("rank") <= top_causes))
              .select(F.lit("cause").alias("board"), "rank", "value", "incident_count"))
    corr = (corridors.filter(F.col("rank") <= top_corridors)
            .select(F.lit("corridor").alias("board"), "rank", "value", "incident_count"))
    return top_corridor.unionByName(causes).unionByName(corr).withColumn(
        "rank", F.col("rank").cast("int"))


def badge(score: Column) -> Column:
    """List badge: Low <= 25 < Medium <= 50 < High <= 75 < Critical (null is 0)."""
    s = F.coalesce(score, F.lit(0.0))
    return (F.when(s <= 25, "Low").when(s <= 50, "Medium").when(s <= 75, "High")
            .otherwise("Critical"))


def map_band(score: Column) -> Column:
    """Map colour band: steps up at >= 25, 50, 75 (null is 0)."""
    s = F.coalesce(score, F.lit(0.0))
    return (F.when(s >= 75, "critical").when(s >= 50, "high").when(s >= 25, "medium")
            .otherwise("low"))


def risk_badges(history: DataFrame) -> DataFrame:
    return history.select("id", "impact_score", badge(F.col("impact_score")).alias("badge"),
                          map_band(F.col("impact_score")).alias("map_band"))


def map_markers(history: DataFrame, newest: int = 600) -> DataFrame:
    top = history.select("id", "latitude", "longitude", "event_cause", "status", "impact_score",
                         "start_datetime").orderBy(*newest_first(history)).limit(newest)
    return top.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "id", "latitude", "longitude", "event_cause", "status", "impact_score",
        map_band(F.col("impact_score")).alias("map_band"))


def hotspot_grouping_cube(history: DataFrame) -> DataFrame:
    """Corridor > zone > station roll-up in one grouped aggregate (ROLLUP)."""
    agg = history.rollup("corridor", "zone", "police_station").agg(
        F.count(F.lit(1)).cast("bigint").alias("incident_count"),
        F.count_if("requires_road_closure").cast("bigint").alias("closure_count"),
        F.grouping_id().alias("_gid"))
    level = (F.lit(3) - F.expr("bit_count(_gid)")).cast("int")
    return agg.select(level.alias("level"), "corridor", "zone", "police_station",
                      "incident_count", "closure_count",
                      (F.col("closure_count") / F.col("incident_count")).alias("closure_rate"))


def weekday_hour_profile(history: DataFrame) -> DataFrame:
    """All 168 (weekday, hour) cells, empty ones included."""
    spark = history.sparkSession
    cells = (spark.range(168).select((F.col("id") / 24).cast("int").alias("weekday"),
                                     (F.col("id") % 24).cast("int").alias("hour")))
    agg = history.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("incident_count"),
        F.count_if("requires_road_closure").cast("bigint").alias("closure_count"),
        F.avg("clearance_time_hr").alias("mean_clearance_hr"))
    out = cells.join(F.broadcast(agg), ["weekday", "hour"], "left")
    return out.select("weekday", "hour", (F.col("weekday") * 24 + F.col("hour")).cast("int")
                      .alias("time_index"),
                      F.coalesce("incident_count", F.lit(0)).cast("bigint").alias("incident_count"),
                      F.coalesce("closure_count", F.lit(0)).cast("bigint").alias("closure_count"),
                      "mean_clearance_hr")


def monthly_cause_trend(history: DataFrame) -> DataFrame:
    """Dense month x cause grid with month-over-month change.

    The aggregate is small (months x causes); the dense grid is built from the
    month range (a ``sequence``) and the distinct causes, both bounded by the
    calendar and the cause vocabulary, not by the row count.
    """
    df = history.select(utc_month_start(F.col("start_datetime")).alias("month_start"),
                        "event_cause", "requires_road_closure")
    agg = df.groupBy("month_start", "event_cause").agg(
        F.count(F.lit(1)).cast("bigint").alias("incident_count"),
        F.count_if("requires_road_closure").cast("bigint").alias("closure_count"))
    lo = agg.agg(F.min("month_start")).scalar()
    hi = agg.agg(F.max("month_start")).scalar()
    grid = agg.select("event_cause").distinct().select(
        F.explode(F.sequence(lo, hi, F.expr("interval 1 month"))).alias("month_start"),
        "event_cause")
    a = agg.select(F.col("month_start").alias("_m"), F.col("event_cause").alias("_c"),
                   F.col("incident_count").alias("_n"), F.col("closure_count").alias("_p"))
    full = grid.join(a, grid["month_start"].eqNullSafe(a["_m"])
                     & grid["event_cause"].eqNullSafe(a["_c"]), "left").select(
        "month_start", "event_cause",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("incident_count"),
        F.coalesce("_p", F.lit(0)).cast("bigint").alias("closure_count"))
    w = Window.partitionBy("event_cause").orderBy("month_start")
    prev = F.coalesce(F.lag("incident_count").over(w), F.lit(0)).cast("bigint")
    return full.select("month_start", "event_cause", "incident_count", "closure_count",
                       prev.alias("prev_month_count"),
                       (F.col("incident_count") - prev).alias("change"))


def cause_corridor_closure_matrix(history: DataFrame, lookups: DataFrame) -> DataFrame:
    agg = history.filter(F.col("event_cause").isNotNull()).groupBy("event_cause", "corridor").agg(
        F.count(F.lit(1)).cast("bigint").alias("incident_count"),
        F.count_if("requires_road_closure").cast("bigint").alias("closure_count"))
    rates = lookups.filter(F.col("feature") == "cause_corridor_closure_rate").select(
        F.col("key").alias("_k"), F.col("value").alias("smoothed_rate"))
    out = agg.join(rates, F.concat(F.col("event_cause"), F.lit("_"), F.col("corridor"))
                   == F.col("_k"), "left")
    return out.select("event_cause", "corridor", "incident_count", "closure_count",
                      (F.col("closure_count") / F.col("incident_count")).alias("closure_rate"),
                      "smoothed_rate")


def geo_sector_heatmap(history: DataFrame, lookups: DataFrame) -> DataFrame:
    total = history.agg(F.count(F.lit(1))).scalar()
    agg = history.groupBy("geo_sector", "lat_grid", "lon_grid").agg(
        F.count(F.lit(1)).cast("bigint").alias("incident_count"),
        F.count_if("requires_road_closure").cast("bigint").alias("closure_count"))
    rates = lookups.filter(F.col("feature") == "geo_closure_rate").select(
        F.col("key").alias("geo_sector"), F.col("value").alias("smoothed_rate"))
    return agg.join(rates, "geo_sector", "left").select(
        "geo_sector", "lat_grid", "lon_grid", "incident_count", "closure_count",
        (F.col("incident_count") / total).alias("share"), "smoothed_rate")


def vehicle_type_breakdown(history: DataFrame) -> DataFrame:
    df = history.filter(F.col("event_cause").isin("vehicle_breakdown", "accident"))
    v = F.lower(F.col("veh_type"))
    df = df.withColumn("vehicle", F.when(v.isNull() | (v == ""), "unknown").otherwise(v))
    counts = df.groupBy("event_cause", "vehicle").agg(
        F.count(F.lit(1)).cast("bigint").alias("incident_count"),
        F.count_if("requires_road_closure").cast("bigint").alias("closure_count"),
        F.count("clearance_time_hr").cast("bigint").alias("valid_clearance_count"))
    med = exact_percentiles(df, ["event_cause", "vehicle"], "clearance_time_hr",
                            {"median_clearance_hr": 0.5}).drop("n")
    return counts.join(med, ["event_cause", "vehicle"], "left")


def planned_vs_unplanned(history: DataFrame) -> DataFrame:
    return history.groupBy("event_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("incident_count"),
        F.avg(F.col("requires_road_closure").cast("double")).alias("closure_rate"),
        F.avg("impact_score").alias("mean_impact"),
        F.avg("clearance_time_hr").alias("mean_clearance_hr"),
        F.count_if("clearance_time_excluded_long_tail").cast("bigint").alias("long_tail_count"))


def impact_band_distribution(history: DataFrame) -> DataFrame:
    agg = history.groupBy("police_station", badge(F.col("impact_score")).alias("badge")).agg(
        F.count(F.lit(1)).cast("bigint").alias("incident_count"))
    w = Window.partitionBy("police_station")
    return agg.select("police_station", "badge", "incident_count",
                      (F.col("incident_count") / F.sum("incident_count").over(w)).alias("share"))


def clearance_percentiles_by_cause(history: DataFrame) -> DataFrame:
    df = history.filter(F.col("clearance_time_hr").isNotNull() & F.col("event_cause").isNotNull())
    means = df.groupBy("event_cause").agg(F.avg("clearance_time_hr").alias("mean_hr"))
    pct = exact_percentiles(df, ["event_cause"], "clearance_time_hr",
                            {"median_hr": 0.5, "p90_hr": 0.9})
    return pct.join(means, "event_cause").select("event_cause", "n", "mean_hr", "median_hr",
                                                 "p90_hr")


def long_tail_clearance_audit(current: DataFrame) -> DataFrame:
    df = current.filter(F.col("start_datetime").isNotNull() & F.col("closed_datetime").isNotNull())
    h = hours_between(F.col("closed_datetime"), F.col("start_datetime"))
    agg = df.groupBy("police_station").agg(
        F.count(F.lit(1)).cast("bigint").alias("with_close"),
        F.count_if(h <= 0).cast("bigint").alias("non_positive"),
        F.count_if((h > 0) & (h <= 24)).cast("bigint").alias("valid"),
        F.count_if(h == 24).cast("bigint").alias("exactly_24h"),
        F.count_if(h > 24).cast("bigint").alias("long_tail"))
    return agg.withColumn("long_tail_share", F.col("long_tail") / F.col("with_close"))


def open_incident_backlog(history: DataFrame) -> DataFrame:
    t = history.agg(F.max("start_datetime")).scalar()
    df = history.filter(F.col("status") == "active").withColumn(
        "_age", hours_between(t, F.col("start_datetime")))
    counts = df.groupBy("police_station").agg(
        F.count(F.lit(1)).cast("bigint").alias("open_count"),
        F.min("start_datetime").alias("oldest_start"),
        F.count_if(F.col("start_datetime") < t - F.expr("INTERVAL 7 DAYS")).cast("bigint")
        .alias("open_over_7d"))
    med = exact_percentiles(df, ["police_station"], "_age", {"median_age_hours": 0.5}).drop("n")
    return counts.join(med, "police_station", "left")

