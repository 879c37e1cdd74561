"""Jobs of the response service: feedback, incoming events and action cards."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.numeric import round_half_even
from roadpulse.functions.timeparse import parse_utc
from roadpulse.operators import events, feedback, neighbours, response
from roadpulse.plans.history import IncidentPipeline
from roadpulse.plans.similarity import candidate_index
from roadpulse.session import materialize, new_run_dir, source_fingerprint
from roadpulse.sources.tables import parse_feedback, read_feedback_log, read_incoming_events, table_path


# ---------------------------------------------------------------- feedback

def _feedback_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    path = table_path(tables_dir, "feedback_log")
    key = source_fingerprint(spark, path)

    def build():
        accepted, _ = feedback.record_feedback(read_feedback_log(spark, path))
        return accepted

    def build_rejects():
        _, rejected = feedback.record_feedback(read_feedback_log(spark, path))
        return rejected

    return (materialize(build, spark, "feedback", key),
            materialize(build_rejects, spark, "feedback_rejects", key))


def record_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted feedback entries (written with their rejects alongside)."""
    accepted, _ = _feedback_tables(spark, tables_dir)
    return accepted


def accept_feedback_payloads(payloads: DataFrame, log: str) -> DataFrame:
    """Append new feedback payloads to a log of JSON lines; returns the new entries as the log holds them.

    Each call adds a folder of its own below ``log``, so earlier entries are never
    touched and a stopped call leaves none behind.  Rejected payloads are written
    to the work area with the names of their missing fields.
    """
    spark = payloads.sparkSession
    accepted, rejected = feedback.stamp_payloads(payloads)
    batch = f"{log.rstrip('/')}/batch-{uuid.uuid4().hex}"
    accepted.write.text(batch)
    rejected.write.parquet(new_run_dir(spark, "rejected_feedback"))
    keys = F.array_sort(F.map_keys("extras"))
    return parse_feedback(spark.read.text(batch)).select(
        "log_offset", "feedback_id", parse_utc("recorded_at").alias("recorded_at"), "incident_id",
        "predicted_closure_probability", "actual_required_closure", "predicted_eta_hours", "actual_clearance_hours",
        keys.alias("extra_keys"), F.transform(keys, lambda k: F.col("extras")[k]).alias("extra_values"))


def learning_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedback.learning_log(record_feedback(spark, tables_dir))


def grade_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedback.grade_feedback(record_feedback(spark, tables_dir))


def feedback_calibration_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedback.calibration_bins(record_feedback(spark, tables_dir))


def feedback_accuracy_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    fb = record_feedback(spark, tables_dir)
    return feedback.accuracy_trend(feedback.grade_feedback(fb), fb)


def feedback_outcome_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = IncidentPipeline.for_tables(spark, tables_dir)
    return feedback.outcome_conflicts(record_feedback(spark, tables_dir), p.current)


def eta_error_by_corridor(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = IncidentPipeline.for_tables(spark, tables_dir)
    return feedback.eta_error_by_corridor(grade_feedback(spark, tables_dir), p.current)


# ---------------------------------------------------------------- incoming events

def _incoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_incoming_events(spark, table_path(tables_dir, "incoming_events"))


def validate_event_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery with its missing fields; rejected deliveries are written apart."""
    checked = events.validate_events(_incoming(spark, tables_dir))
    out = new_run_dir(spark, "event_rejects")
    checked.filter(~F.col("accepted")).write.parquet(out)
    return checked.select("delivery_id", "event_key", "accepted", "missing")


def resolved_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(tables_dir, "incoming_events")
    return materialize(lambda: events.resolve_defaults(events.accepted_events(_incoming(spark, tables_dir))),
                       spark, "resolved_events", source_fingerprint(spark, path))


def resolve_event_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolved_events(spark, tables_dir).select(*events.RESOLVED_COLUMNS)


def enriched_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = IncidentPipeline.for_tables(spark, tables_dir)
    key = p.key + "-" + source_fingerprint(spark, table_path(tables_dir, "incoming_events"))
    return materialize(lambda: events.enrich_events(resolved_events(spark, tables_dir), p.lookups),
                       spark, "enriched_events", key)


def incoming_event_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_events(spark, tables_dir).select(*events.ENRICHED_COLUMNS)


def event_neighbour_rows(spark: SparkSession, tables_dir: str, resolved: DataFrame) -> DataFrame:
    """Five most similar history incidents per event (request: its own cause and sent corridor)."""
    p = IncidentPipeline.for_tables(spark, tables_dir)
    req = neighbours.requests_frame(resolved, "event_key", F.col("latitude"), F.col("longitude"),
                                    F.col("event_cause"), F.col("sent_corridor"), F.lit(5))
    res = neighbours.exact_top_k(candidate_index(p, bonus_classes=True), req)
    return res.select(F.col("q_id").alias("event_key"), "rank", "id", "distance_km", "score")


def event_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_neighbour_rows(spark, tables_dir, resolved_events(spark, tables_dir))


# ---------------------------------------------------------------- action cards

def _card_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows as card inputs: p is the cause closure rate (4 decimals), eta the clearance."""
    h = IncidentPipeline.for_tables(spark, tables_dir).history_full
    return h.select("id", "police_station", "event_cause", "priority", "impact_score",
                    "hotspot_score",
                    round_half_even(F.col("cause_closure_rate"), 4).alias("p"),
                    round_half_even(F.col("clearance_time_hr"), 2).alias("eta"))


def _cards(df: DataFrame) -> DataFrame:
    return df.withColumns(response.card_columns(F.col("event_cause"), F.col("priority"),
                                                F.col("impact_score"), F.col("p"),
                                                F.col("hotspot_score")))


def action_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cards(_card_inputs(spark, tables_dir)).select(
        "id", "effective_probability", "manpower", "barricade_level", "diversion_severity",
        "escalation_level")


def action_card_rationale(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _cards(_card_inputs(spark, tables_dir))
    notes = response.rationale(F.col("event_cause"), F.col("impact_score"),
                               F.col("effective_probability"), F.col("manpower"),
                               F.col("barricade_level"), F.col("hotspot_score"), F.col("eta"))
    return c.select("id", notes.alias("notes")).withColumn("note_count",
                                                           F.size("notes").cast("int"))


def escalation_summary_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _cards(_card_inputs(spark, tables_dir))
    return c.groupBy("police_station", "escalation_level").agg(
        F.count(F.lit(1)).cast("bigint").alias("cards"),
        F.sum("manpower").cast("bigint").alias("total_manpower"),
        F.count_if(F.col("barricade_level") == "heavy").cast("bigint").alias("heavy_barricades"),
        F.count_if(F.col("diversion_severity") == "full_closure_diversion").cast("bigint")
        .alias("full_diversions"))
