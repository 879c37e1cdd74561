"""History features: time, grid, interaction keys, lookups, hotspot and impact.

The lookup bundle is fitted with one pass: every history row is unpivoted
into (key column, key value) pairs and a single grouped aggregate counts rows
and closures per pair (partial aggregation runs map-side, so a hot key costs
no more than any other).  Frequencies and smoothed closure rates are derived
from those counts.  Applying the bundle is one left join per key column, against
all its features side by side; the size of each such table decides whether it is broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.numeric import round_half_even
from roadpulse.functions.timeparse import utc_hour, utc_month, utc_weekday

RUSH_HOURS = (8, 9, 10, 18, 19, 20)
DEFAULT_LAT, DEFAULT_LON = 12.97, 77.59
NULL_TOKEN = "<NA>"

# Frequency features: output column -> key column.
FREQUENCY_FEATURES = {
    "corridor_freq": "corridor",
    "station_freq": "police_station",
    "zone_freq": "zone",
    "cause_freq": "event_cause",
    "geo_freq": "geo_sector",
    "cause_corridor_freq": "cause_X_corridor",
    "rush_zone_freq": "rush_X_zone",
    "priority_cause_freq": "priority_X_cause",
}
# Smoothed closure-rate features: output column -> key column.
RATE_FEATURES = {
    "cause_closure_rate": "event_cause",
    "corridor_closure_rate": "corridor",
    "geo_closure_rate": "geo_sector",
    "cause_corridor_closure_rate": "cause_X_corridor",
    "priority_cause_closure_rate": "priority_X_cause",
}
KEY_COLUMNS = sorted(set(FREQUENCY_FEATURES.values()) | set(RATE_FEATURES.values()))

TIME_FEATURES = ["hour", "weekday", "month", "is_weekend", "is_rush_hour", "hour_sin", "hour_cos",
                 "weekday_sin", "weekday_cos", "time_index"]
CROSS_KEYS = ["rush_X_weekday", "cause_X_corridor", "rush_X_zone", "priority_X_cause"]

# Lookup tables larger than this many rows (some 10 MB) are joined with a shuffle, not broadcast.
BROADCAST_ROW_LIMIT = 100_000


@dataclass(frozen=True)
class FeatureConfig:
    smoothing: float = 12.0
    rush_hours: tuple = RUSH_HOURS
    default_lat: float = DEFAULT_LAT
    default_lon: float = DEFAULT_LON
    grid_scale: float = 1000.0
    hotspot_weights: tuple = (0.4, 0.4, 0.2)
    high_priority_weight: float = 2.0


DEFAULT_FEATURES = FeatureConfig()


def time_columns(hour: Column, weekday: Column, month: Column,
                 config: FeatureConfig = DEFAULT_FEATURES) -> dict[str, Column]:
    """Calendar-derived columns from hour, weekday (0 = Monday) and month."""
    two_pi = 2.0 * math.pi
    return {
        "hour": hour.cast("int"),
        "weekday": weekday.cast("int"),
        "month": month.cast("int"),
        "is_weekend": F.when(weekday.isin(5, 6), 1).otherwise(0).cast("int"),
        "is_rush_hour": F.when(hour.isin(*config.rush_hours), 1).otherwise(0).cast("int"),
        "hour_sin": F.sin(F.lit(two_pi) * hour / 24.0),
        "hour_cos": F.cos(F.lit(two_pi) * hour / 24.0),
        "weekday_sin": F.sin(F.lit(two_pi) * weekday / 7.0),
        "weekday_cos": F.cos(F.lit(two_pi) * weekday / 7.0),
        "time_index": (weekday * 24 + hour).cast("int"),
    }


def add_time_features(df: DataFrame, ts_col: str = "start_datetime",
                      config: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    ts = F.col(ts_col)
    # Evaluate hour/weekday once, then derive the rest from the columns.
    df = df.withColumns({"hour": utc_hour(ts), "weekday": utc_weekday(ts), "month": utc_month(ts)})
    cols = time_columns(F.col("hour"), F.col("weekday"), F.col("month"), config)
    return df.withColumns(cols)


def grid_columns(lat: Column, lon: Column,
                 config: FeatureConfig = DEFAULT_FEATURES) -> dict[str, Column]:
    """~110 m grid cell: half-even rounding of coordinate x 1000.

    A coordinate that is null, NaN, infinite or too large for a cell number counts as
    missing and takes the default.
    """
    def cell(coordinate: Column, default: float) -> Column:
        usable = F.abs(coordinate) * F.lit(config.grid_scale) < F.lit(2.0 ** 31 - 1)
        return F.rint(F.when(usable, coordinate).otherwise(F.lit(default)) * F.lit(config.grid_scale)).cast("int")

    return {"lat_grid": cell(lat, config.default_lat), "lon_grid": cell(lon, config.default_lon)}


def add_spatial_features(df: DataFrame, config: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    df = df.withColumns(grid_columns(F.col("latitude"), F.col("longitude"), config))
    return df.withColumn("geo_sector", F.concat(F.col("lat_grid").cast("string"), F.lit("_"),
                                                F.col("lon_grid").cast("string")))


def _tok(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NULL_TOKEN))


def cross_key_columns() -> dict[str, Column]:
    """The four interaction keys; a null part is spelled ``<NA>``."""
    return {
        "rush_X_weekday": F.concat(_tok(F.col("is_rush_hour")), F.lit("_"), _tok(F.col("weekday"))),
        "cause_X_corridor": F.concat(_tok(F.col("event_cause")), F.lit("_"), _tok(F.col("corridor"))),
        "rush_X_zone": F.concat(_tok(F.col("is_rush_hour")), F.lit("_"), _tok(F.col("zone"))),
        "priority_X_cause": F.concat(_tok(F.col("priority")), F.lit("_"), _tok(F.col("event_cause"))),
    }


def add_cross_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(cross_key_columns())


def keyed_counts(base: DataFrame, label_col: str = "requires_road_closure") -> DataFrame:
    """(key_column, key, n, positives) for every non-null key of every key column.

    One unpivot plus one grouped aggregate over the base rows.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(k).alias("key_column"), F.col(k).cast("string").alias("key"))
        for k in KEY_COLUMNS]))
    y = F.col(label_col).cast("int")
    melted = base.select(pairs.alias("p"), y.alias("y")).select("p.key_column", "p.key", "y")
    return (melted.filter(F.col("key").isNotNull())
            .groupBy("key_column", "key")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                 F.sum("y").cast("bigint").alias("positives")))


def global_rate(base: DataFrame, label_col: str = "requires_road_closure") -> DataFrame:
    """One row: n, positives and mean label over the base rows."""
    return base.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.coalesce(F.sum(F.col(label_col).cast("int")), F.lit(0)).cast("bigint").alias("positives"),
    ).withColumn("value", F.try_divide("positives", "n"))


def key_totals(base: DataFrame) -> DataFrame:
    """One row: a map from each key column to its number of rows with a key."""
    return base.agg(F.create_map(*[x for k in KEY_COLUMNS for x in (F.lit(k), F.count(k))]).alias("totals"))


def lookup_values(counts: DataFrame, totals: Column, g: Column, config: FeatureConfig = DEFAULT_FEATURES
                  ) -> DataFrame:
    """Frequency and smoothed-rate rows (feature, key, n, positives, value).

    ``totals`` maps each key column to its number of rows with a key, and ``g``
    is the global closure rate (both scalar columns).  Every count row yields
    the rows of all features of its key column, so ``counts`` is read once.
    """
    features = {**FREQUENCY_FEATURES, **RATE_FEATURES}
    of_key = F.create_map(*[x for k in KEY_COLUMNS for x in (
        F.lit(k), F.array(*[F.lit(f) for f, key in features.items() if key == k]))])
    rows = counts.select(F.explode(of_key[F.col("key_column")]).alias("feature"), "key_column", "key", "n",
                         "positives")
    is_rate = F.col("feature").isin(*RATE_FEATURES)
    rate = (F.col("positives") + F.lit(config.smoothing) * g) / (F.col("n") + F.lit(config.smoothing))
    return rows.select("feature", "key", "n", F.when(is_rate, F.col("positives")).alias("positives"),
                       F.when(is_rate, rate).otherwise(F.col("n") / totals[F.col("key_column")]).alias("value"))


def dealt(table: DataFrame, rows: int) -> DataFrame:
    """A lookup table with the join that suits its number of rows: beyond the limit neither side is broadcast."""
    return F.broadcast(table) if rows <= BROADCAST_ROW_LIMIT else table.hint("merge")


def apply_lookups(df: DataFrame, lookups: DataFrame, missing_rate: Column | None,
                  missing_freq: Column | None = None,
                  features: dict[str, str] | None = None) -> DataFrame:
    """Attach lookup values as columns by exact key match.

    ``missing_rate``/``missing_freq`` fill keys absent from the lookups (and
    null keys).  ``lookups`` must be a materialised table, as its rows are counted
    per feature.
    """
    features = features or {**FREQUENCY_FEATURES, **RATE_FEATURES}
    lk = lookups.filter(F.col("key").isNotNull()).select("feature", "key", "value")
    sizes = {r["feature"]: r["count"] for r in lk.groupBy("feature").count().collect()}
    values = {}
    for key_col in dict.fromkeys(features.values()):
        found = [f for f, k in features.items() if k == key_col]
        part = lk.filter(F.col("feature").isin(found)).groupBy(F.col("key").alias(f"_k_{key_col}")).agg(*[
            F.max(F.when(F.col("feature") == f, F.col("value"))).alias(f"_v_{f}") for f in found])
        part = dealt(part, max(sizes.get(f, 0) for f in found))
        df = df.join(part, df[key_col].cast("string") == part[f"_k_{key_col}"], "left").drop(f"_k_{key_col}")
        for feature in found:
            fill = missing_rate if feature in RATE_FEATURES else missing_freq
            value = F.col(f"_v_{feature}")
            values[feature] = value if fill is None else F.coalesce(value, fill)
    return df.withColumns({f: values[f] for f in features}).drop(*[f"_v_{f}" for f in features])


def raw_hotspot(config: FeatureConfig = DEFAULT_FEATURES) -> Column:
    a, b, c = config.hotspot_weights
    return (F.lit(a) * F.col("cause_corridor_closure_rate") + F.lit(b) * F.col("geo_closure_rate")
            + F.lit(c) * F.col("priority_cause_closure_rate"))


def score_columns(raw: Column, max_ref: Column, priority: Column,
                  config: FeatureConfig = DEFAULT_FEATURES) -> dict[str, Column]:
    """impact_score = R(raw/m*w*100, 1), hotspot_score = R(raw/m*10, 2)."""
    x = raw / max_ref
    w = F.when(F.upper(priority) == "HIGH", F.lit(config.high_priority_weight)).otherwise(F.lit(1.0))
    return {
        "impact_score": round_half_even(x * w * F.lit(100.0), 1),
        "hotspot_score": round_half_even(x * F.lit(10.0), 2),
    }


def hotspot_max_ref(history_raw: DataFrame) -> DataFrame:
    """One row: max raw hotspot if above 0, else 1.0."""
    return history_raw.agg(F.max("raw_hotspot").alias("m")).select(
        F.when(F.col("m") > 0, F.col("m")).otherwise(F.lit(1.0)).alias("value"))


def compare_lookups(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every (feature, key) of two lookup bundles side by side, with the change in value."""
    o, n = (df.select(F.col("feature").alias(f"{v}_feature"), F.col("key").alias(f"{v}_key"),
                      F.col("n").alias(f"{v}_n"), F.col("value").alias(f"{v}_value"))
            for v, df in (("old", old), ("new", new)))
    same = (F.col("old_feature") == F.col("new_feature")) & F.col("old_key").eqNullSafe(F.col("new_key"))
    return o.join(n, same, "full").select(
        F.coalesce("old_feature", "new_feature").alias("feature"), F.coalesce("old_key", "new_key").alias("key"),
        "old_n", "new_n", "old_value", "new_value", (F.col("new_value") - F.col("old_value")).alias("value_change"))
