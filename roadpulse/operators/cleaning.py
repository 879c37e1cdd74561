"""Cleaning of raw incident exports.

``clean_incidents`` turns the raw export into typed rows without dropping any:
times are parsed value by value, categorical texts are trimmed of Unicode
white space, missing priorities take the commonest cleaned priority, missing
places become ``Unknown``, coordinates get a validity flag and the closure
label becomes a boolean.  Clearance hours and their flags come from the start
and close times.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.text import closure_flag, closure_label_known, ustrip
from roadpulse.functions.timeparse import hours_between, parse_utc

TIME_COLUMNS = ["start_datetime", "closed_datetime", "end_datetime", "modified_datetime",
                "created_date", "resolved_datetime"]
TEXT_COLUMNS = ["event_type", "event_cause", "status", "priority", "corridor", "police_station",
                "zone", "veh_type", "authenticated"]
PLACE_COLUMNS = ["corridor", "police_station", "zone"]

CLEAN_COLUMNS = [
    "id", "event_type", "event_cause", "priority", "status", "corridor", "police_station", "zone",
    "latitude", "longitude", "requires_road_closure", "start_datetime", "closed_datetime",
    "end_datetime", "modified_datetime", "created_date", "resolved_datetime", "veh_type", "veh_no",
    "authenticated", "coords_valid", "has_valid_start", "clearance_time_hr", "has_valid_clearance",
    "clearance_time_excluded_long_tail",
]


@dataclass(frozen=True)
class CleaningConfig:
    """Parameters of the cleaning rules (defaults are the service's)."""

    lat_min: float = 12.4
    lat_max: float = 13.6
    lon_min: float = 77.0
    lon_max: float = 78.2
    default_priority: str = "High"
    unknown_place: str = "Unknown"
    max_clearance_hours: float = 24.0


DEFAULT_CLEANING = CleaningConfig()


def priority_mode(raw: DataFrame, config: CleaningConfig = DEFAULT_CLEANING) -> DataFrame:
    """One row: the fill value for missing priorities and its counts.

    The fill value is the commonest non-null trimmed priority (case kept);
    ties take the smallest string; with no priority at all it is the default.
    The aggregate has one group per distinct priority text, so it is tiny
    whatever the input size; partial aggregation runs map-side.
    """
    p = raw.select(ustrip("priority").alias("p"))
    counts = p.groupBy("p").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.coalesce(
            F.min_by("p", F.when(F.col("p").isNotNull(), F.struct(-F.col("n"), F.col("p")))),
            F.lit(config.default_priority)).alias("fill_value"),
        F.coalesce(F.max(F.when(F.col("p").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("mode_count"),
        F.coalesce(F.sum(F.when(F.col("p").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("nonnull_rows"),
        F.coalesce(F.sum(F.when(F.col("p").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("null_rows"),
    )


def clearance_columns(start: F.Column, closed: F.Column,
                      max_hours: float = 24.0) -> dict[str, F.Column]:
    """Clearance hours (0 < h <= max) and the two never-null flags."""
    h = hours_between(closed, start)
    both = start.isNotNull() & closed.isNotNull()
    valid = both & (h > 0) & (h <= max_hours)
    return {
        "clearance_time_hr": F.when(valid, h),
        "has_valid_clearance": F.coalesce(valid, F.lit(False)),
        "clearance_time_excluded_long_tail": F.coalesce(both & (h > max_hours), F.lit(False)),
    }


def clean_incidents(raw: DataFrame, config: CleaningConfig = DEFAULT_CLEANING,
                    fill: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Typed, normalised incident rows; one output row per input row.  Columns in ``keep`` stay as they are.

    ``fill`` is the one-row result of :func:`priority_mode`; it is computed
    from ``raw`` when not given.  It enters as a scalar subquery, evaluated once.
    """
    if fill is None:
        fill = priority_mode(raw, config)
    df = raw.withColumns({c: ustrip(c) for c in TEXT_COLUMNS})
    df = df.withColumn("event_cause", F.lower("event_cause"))
    df = df.withColumns({c: parse_utc(c) for c in TIME_COLUMNS})
    fill_value = fill.select("fill_value").scalar()
    lat, lon = F.col("latitude"), F.col("longitude")
    df = df.withColumns({
        "priority": F.coalesce(F.col("priority"), fill_value),
        **{c: F.coalesce(F.col(c), F.lit(config.unknown_place)) for c in PLACE_COLUMNS},
        "coords_valid": F.coalesce(
            lat.between(config.lat_min, config.lat_max) & lon.between(config.lon_min, config.lon_max),
            F.lit(False)),
        "requires_road_closure": closure_flag("requires_road_closure"),
        "has_valid_start": F.col("start_datetime").isNotNull(),
    })
    df = df.withColumns(clearance_columns(F.col("start_datetime"), F.col("closed_datetime"),
                                          config.max_clearance_hours))
    return df.select(*CLEAN_COLUMNS, *keep)


def clearance_labels(raw: DataFrame, config: CleaningConfig = DEFAULT_CLEANING) -> DataFrame:
    """Clearance hours and flags for every raw row."""
    df = raw.select("id", parse_utc("start_datetime").alias("start_datetime"),
                    parse_utc("closed_datetime").alias("closed_datetime"))
    return df.withColumns(clearance_columns(F.col("start_datetime"), F.col("closed_datetime"),
                                            config.max_clearance_hours))


QUARANTINE_REASONS = ["missing_cause", "missing_start_time", "bad_start_time", "bad_coordinates",
                      "unknown_closure_label"]


def quarantine_reasons(raw: DataFrame, config: CleaningConfig = DEFAULT_CLEANING) -> DataFrame:
    """Every raw row with its validation reasons (possibly empty), in a fixed order."""
    cause = F.lower(ustrip("event_cause"))
    start_txt = ustrip("start_datetime")
    lat, lon = F.col("latitude"), F.col("longitude")
    coords_ok = F.coalesce(
        lat.between(config.lat_min, config.lat_max) & lon.between(config.lon_min, config.lon_max),
        F.lit(False))
    checks = [
        (cause.isNull() | (cause == "")),
        (start_txt.isNull() | (start_txt == "")),
        (start_txt.isNotNull() & (start_txt != "") & parse_utc("start_datetime").isNull()),
        ~coords_ok,
        ~closure_label_known("requires_road_closure"),
    ]
    reasons = F.filter(
        F.array(*[F.when(c, F.lit(name)) for c, name in zip(checks, QUARANTINE_REASONS)]),
        lambda x: x.isNotNull())
    return raw.select(
        "id", reasons.alias("reasons"),
        F.col("start_datetime").alias("raw_start_datetime"),
        F.col("requires_road_closure").alias("raw_requires_road_closure"),
        *[F.col(c) for c in raw.columns if c not in ("id",)],
    )


def split_quarantine(raw: DataFrame, config: CleaningConfig = DEFAULT_CLEANING
                     ) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with reasons, raw rows fit for analysis)."""
    tagged = quarantine_reasons(raw, config)
    bad = tagged.filter(F.size("reasons") > 0).select(
        "id", "reasons", "raw_start_datetime", "raw_requires_road_closure")
    good = tagged.filter(F.size("reasons") == 0).select(*raw.columns)
    return bad, good


def cleaning_health(raw: DataFrame, cleaned: DataFrame, current: DataFrame) -> DataFrame:
    """One row of health counts; each input is scanned once with one aggregate."""
    raw_counts = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    clean_counts = cleaned.agg(
        F.count(F.lit(1)).alias("cleaned_rows"),
        F.count_if("has_valid_start").alias("valid_start_rows"),
        F.count_if("has_valid_clearance").alias("valid_clearance_rows"),
        F.count_if("coords_valid").alias("valid_coordinate_rows"),
    )
    ids = current.agg(F.count(F.lit(1)).alias("distinct_ids"),
                      F.count_if("has_valid_start").alias("history_rows"))
    clean_s = clean_counts.select(F.struct(*clean_counts.columns)).scalar()
    ids_s = ids.select(F.struct(*ids.columns)).scalar()
    cols = {"raw_rows": raw_counts.scalar()}
    for name in clean_counts.columns:
        cols[name] = clean_s[name]
    for name in ids.columns:
        cols[name] = ids_s[name]
    return raw.sparkSession.range(1).select(
        *[c.cast("bigint").alias(n) for n, c in cols.items()])
