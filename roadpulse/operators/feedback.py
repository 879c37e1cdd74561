"""Feedback on predictions: loading, grading and calibration.

Feedback arrives as an append-only log.  Entries missing a required field
are rejected with the names of the missing fields; entries appended twice
(equal in everything but their log offset) are loaded once, at their
smallest offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.text import ustrip
from roadpulse.functions.timeparse import parse_utc, utc_date, utc_weekday
from roadpulse.operators.stats import ordered_positions
from roadpulse.sources.tables import FEEDBACK_LOG_SCHEMA

REQUIRED_FIELDS = ["incident_id", "predicted_closure_probability", "actual_required_closure"]
FEEDBACK_COLUMNS = ["log_offset", "feedback_id", "recorded_at", "incident_id",
                    "predicted_closure_probability", "actual_required_closure",
                    "predicted_eta_hours", "actual_clearance_hours", "extra_json"]


def missing_fields(fields: list[str]):
    """Array of the names of null fields, in the given order."""
    return F.filter(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields]),
                    lambda x: x.isNotNull())


def split_feedback(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted entries, rejected entries with their missing fields)."""
    tagged = log.withColumn("missing", missing_fields(REQUIRED_FIELDS))
    accepted = tagged.filter(F.size("missing") == 0).drop("missing")
    rejected = tagged.filter(F.size("missing") > 0)
    return accepted, rejected


def stamp_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New log lines for feedback payloads, and the rejected payloads with their missing fields.

    ``payloads`` holds a number ``log_offset`` and a JSON object ``payload``.  An
    accepted one becomes one line ``value`` with all its keys as sent, its number,
    and a new id and the current time unless it brings its own.  Text that is no
    JSON object lacks every required field.
    """
    entry = F.from_json("payload", FEEDBACK_LOG_SCHEMA)
    tagged = payloads.withColumn("_entry", entry).select("log_offset", "payload", F.filter(F.array(*[
        F.when(F.col(f"_entry.{f}").isNull(), F.lit(f)) for f in REQUIRED_FIELDS]), lambda x: x.isNotNull()).alias("missing"))
    sent = F.from_json("payload", "map<string,string>")
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    defaults = [F.when(~F.map_contains_key(sent, name), F.concat(F.lit(f'"{name}":"'), value, F.lit('"')))
                for name, value in (("feedback_id", F.uuid()), ("recorded_at", now))]
    # Line breaks in JSON stand between values only; inside texts they are escaped.
    inner = F.regexp_replace(F.regexp_extract("payload", r"(?s)^\s*\{(.*)\}\s*$", 1), r"[\r\n]+", " ")
    number = F.concat(F.lit('"log_offset":'), F.col("log_offset").cast("string"))
    line = F.concat(F.lit("{"), F.concat_ws(",", *defaults, inner, number), F.lit("}"))
    return (tagged.filter(F.size("missing") == 0).select(line.alias("value")),
            tagged.filter(F.size("missing") > 0))


def collapse_repeats(entries: DataFrame) -> DataFrame:
    """Entries equal in every column but the offset become one, at the smallest offset."""
    payload = [c for c in entries.columns if c != "log_offset"]
    return entries.groupBy(*payload).agg(F.min("log_offset").alias("log_offset"))


def type_feedback(entries: DataFrame) -> DataFrame:
    return entries.select(
        "log_offset", "feedback_id", parse_utc("recorded_at").alias("recorded_at"),
        ustrip("incident_id").alias("incident_id"), "predicted_closure_probability",
        "actual_required_closure", "predicted_eta_hours", "actual_clearance_hours", "extra_json")


def record_feedback(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(feedback table rows, rejected rows)."""
    accepted, rejected = split_feedback(log)
    return type_feedback(collapse_repeats(accepted)), rejected


def confirmed_outcomes(feedback: DataFrame) -> DataFrame:
    """(incident_id, confirmed_closure): what the newest entry on each incident says.

    Entries without a time count as the oldest; of equal times the last appended one is the newest.
    """
    age = F.struct(F.col("recorded_at").isNotNull(), "recorded_at", "log_offset")
    return feedback.groupBy("incident_id").agg(F.max_by("actual_required_closure", age).alias("confirmed_closure"))


def learning_log(feedback: DataFrame) -> DataFrame:
    order = [F.col("recorded_at").desc_nulls_last(), F.col("log_offset").desc()]
    out = ordered_positions(feedback, order)
    return out.select("position", *[c for c in FEEDBACK_COLUMNS if c != "extra_json"])


def grade_feedback(feedback: DataFrame, cutoff: float = 0.5) -> DataFrame:
    pred = F.col("predicted_closure_probability") >= cutoff
    return feedback.select(
        "log_offset", "incident_id", pred.alias("predicted_closure"), "actual_required_closure",
        (pred == F.col("actual_required_closure")).alias("hit"),
        "predicted_eta_hours", "actual_clearance_hours",
        (F.col("predicted_eta_hours") - F.col("actual_clearance_hours")).alias("eta_error_hours"))


def calibration_bins(feedback: DataFrame, bins: int = 10) -> DataFrame:
    p = F.col("predicted_closure_probability")
    df = feedback.filter((p >= 0) & (p <= 1)).withColumn(
        "bin", F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int"))
    agg = df.groupBy("bin").agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.avg(p).alias("mean_predicted"),
        F.avg(F.col("actual_required_closure").cast("double")).alias("observed_rate"))
    all_bins = feedback.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(F.broadcast(agg), "bin", "left").select(
        "bin", F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        "mean_predicted", "observed_rate")


def accuracy_trend(graded: DataFrame, recorded: DataFrame, weeks: int = 4) -> DataFrame:
    """Weekly accuracy with a trailing ``weeks`` rolling accuracy over a dense week range."""
    df = graded.join(recorded.select("log_offset", "recorded_at"), "log_offset") \
        .filter(F.col("recorded_at").isNotNull())
    df = df.withColumn("week_start", F.date_sub(utc_date(F.col("recorded_at")),
                                                utc_weekday(F.col("recorded_at"))))
    agg = df.groupBy("week_start").agg(F.count(F.lit(1)).cast("bigint").alias("entries"),
                                       F.count_if("hit").cast("bigint").alias("hits"))
    lo = agg.agg(F.min("week_start")).scalar()
    hi = agg.agg(F.max("week_start")).scalar()
    spark = graded.sparkSession
    weeks_df = spark.range(1).select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS")))
                                     .alias("week_start"))
    full = weeks_df.join(agg, "week_start", "left").select(
        "week_start", F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"))
    # One row per calendar week: the window is bounded by the number of weeks.
    w = Window.orderBy("week_start").rowsBetween(-(weeks - 1), 0)
    roll_e, roll_h = F.sum("entries").over(w), F.sum("hits").over(w)
    return full.select(
        "week_start", "entries", "hits",
        F.when(F.col("entries") > 0, F.col("hits") / F.col("entries")).alias("accuracy"),
        F.when(roll_e > 0, roll_h / roll_e).alias("rolling_4w_accuracy"))


def outcome_conflicts(feedback: DataFrame, current: DataFrame) -> DataFrame:
    inc = current.select(F.col("id").alias("_iid"),
                         F.col("requires_road_closure").alias("recorded_closure"))
    j = feedback.join(inc, feedback["incident_id"] == inc["_iid"], "left")
    kind = (F.when(F.col("_iid").isNull(), F.lit("unknown_incident"))
            .when(F.col("actual_required_closure") != F.col("recorded_closure"),
                  F.lit("label_mismatch")))
    return j.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        "log_offset", "incident_id", F.col("actual_required_closure").alias("feedback_closure"),
        "recorded_closure", "kind")


def eta_error_by_corridor(graded: DataFrame, current: DataFrame) -> DataFrame:
    inc = current.select(F.col("id").alias("incident_id"), "corridor")
    df = graded.filter(F.col("eta_error_hours").isNotNull()).join(inc, "incident_id")
    return df.groupBy("corridor").agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.avg(F.abs("eta_error_hours")).alias("mae_hours"),
        F.avg("eta_error_hours").alias("mean_signed_error"))
