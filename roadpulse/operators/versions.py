"""Incident versions: current state, validity intervals and export audits.

An incident id appears once per exported version, and exports repeat rows.
The distinct cleaned rows of an id are its versions.  Versions are ordered by
``modified_datetime``, ``created_date``, ``status``, ``closed_datetime``,
``priority`` (ascending, null lowest) and then by the remaining columns as
text; the greatest is the current version.  Picking the greatest is a
``max`` over a struct, which is associative, commutative and idempotent, so
the current state can be maintained incrementally in any arrival order and
re-applying an export changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.text import ustrip

ORDER_COLUMNS = ["modified_datetime", "created_date", "status", "closed_datetime", "priority"]

STATE_COLUMNS = [
    "id", "event_type", "event_cause", "priority", "status", "corridor", "police_station", "zone",
    "latitude", "longitude", "requires_road_closure", "start_datetime", "closed_datetime",
    "modified_datetime", "created_date", "veh_type", "coords_valid", "has_valid_start",
    "clearance_time_hr", "has_valid_clearance", "clearance_time_excluded_long_tail",
]
# Columns of the state that hold text.
TEXT_COLUMNS = ["event_type", "event_cause", "priority", "status", "corridor", "police_station", "zone", "veh_type"]


def version_rank_key(columns: list[str]) -> Column:
    """Struct whose ordering is the version order (null lowest at every field).

    Remaining columns compare as text.  The other values of the row follow, so
    that any two distinct versions compare unequal and the winner carries its
    whole row.  Each value that compares as itself is held once, which keeps
    the rows that go through shuffles small.
    """
    rest = [c for c in STATE_COLUMNS if c not in ORDER_COLUMNS and c != "id"]
    as_they_are = [*ORDER_COLUMNS, *[c for c in rest if c in TEXT_COLUMNS]]
    fields = [F.col(c) for c in ORDER_COLUMNS]
    fields += [F.col(c) if c in TEXT_COLUMNS else F.col(c).cast("string").alias(f"t_{c}") for c in rest]
    fields += [F.col(c) for c in columns if c not in as_they_are]
    return F.struct(*fields)


def distinct_versions(cleaned: DataFrame) -> DataFrame:
    """Distinct cleaned rows with the number of input rows behind each.

    Rows are dealt by id, so what follows per id finds them together and needs no second shuffle.
    """
    return cleaned.repartition("id").groupBy(*cleaned.columns).agg(F.count(F.lit(1)).alias("rows"))


def reduce_current(versions: DataFrame) -> DataFrame:
    """Current state per id from a table of distinct versions.

    ``versions`` carries the cleaned columns plus ``rows`` (input rows per
    version).  One aggregate by id; no window.
    """
    payload = [c for c in versions.columns if c != "rows"]
    agg = versions.groupBy("id").agg(
        F.max(version_rank_key(payload)).alias("w"),
        F.count(F.lit(1)).cast("bigint").alias("version_count"),
        F.sum("rows").cast("bigint").alias("row_count"),
    )
    return agg.select(*[F.col(f"w.{c}").alias(c) for c in STATE_COLUMNS],
                      "version_count", "row_count")


def current_state(cleaned: DataFrame) -> DataFrame:
    """Latest version of every incident, with version and row counts."""
    return reduce_current(distinct_versions(cleaned))


def version_history(cleaned: DataFrame) -> DataFrame:
    """One row per version with its validity interval.

    The window partitions by id; an id has few versions.
    """
    versions = distinct_versions(cleaned)
    payload = [c for c in versions.columns if c != "rows"]
    keyed = versions.withColumn("_k", version_rank_key(payload))
    w = Window.partitionBy("id").orderBy("_k")
    out = keyed.select(
        "id",
        F.row_number().over(w).cast("int").alias("version_no"),
        "status", "priority", "closed_datetime", "requires_road_closure",
        F.col("modified_datetime").alias("valid_from"),
        F.lead("modified_datetime").over(w).alias("valid_to"),
        F.lead(F.lit(1)).over(w).isNull().alias("is_current"),
    )
    return out


def export_duplicates(raw: DataFrame) -> DataFrame:
    """Ids exported more than once: exact repeats versus real updates.

    Two-level aggregation: distinct raw rows per id first (map-side partial
    aggregation collapses exact repeats), then per id.
    """
    cols = raw.columns
    per_row = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_row.groupBy("id").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_versions"),
        (F.count_distinct(ustrip("status")) > 1).alias("status_changed"),
    )
    return per_id.filter(F.col("row_count") > 1).select(
        "id", "row_count", "distinct_versions",
        (F.col("row_count") - F.col("distinct_versions")).alias("exact_repeats"),
        "status_changed",
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Counts of (status of version v, status of version v+1) pairs."""
    w = Window.partitionBy("id").orderBy("version_no")
    pairs = history.select(
        F.col("status").alias("from_status"),
        F.lead("status").over(w).alias("to_status"),
        F.lead("version_no").over(w).alias("_next"),
    ).filter(F.col("_next").isNotNull())
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("transitions"))
