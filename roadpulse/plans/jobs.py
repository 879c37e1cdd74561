"""Runnable jobs over a folder of tables.

Each job takes a session and the folder holding the service's Parquet tables
(``incidents``, ``incoming_events``, ``feedback_log``, ``similarity_requests``,
``replan_requests``) and returns the job's result as a DataFrame.  Jobs that
publish tables write them below the session's work area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import approx, cleaning, features, forecast, reports, spatial, standby, timeseries, versions
from roadpulse.plans.history import IncidentPipeline
from roadpulse.session import materialize, new_run_dir
from roadpulse.sources.tables import read_csv, write_csv


def pipeline(spark: SparkSession, tables_dir: str) -> IncidentPipeline:
    return IncidentPipeline.for_tables(spark, tables_dir)


# ---------------------------------------------------------------- cleaning

def clean_incident_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned incident table, one row per raw row, written with a report of its health counts."""
    p = pipeline(spark, tables_dir)
    p.health
    return p.cleaned


def clean_csv_export(spark: SparkSession, export: str) -> DataFrame:
    """Clean an export of CSV files and write the result as CSV; returns what those files hold."""
    cleaned = IncidentPipeline(spark, export, fmt="csv").cleaned
    out = new_run_dir(spark, "cleaned_csv")
    write_csv(cleaned, out)
    return read_csv(spark, out, cleaned.schema)


def clearance_time_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clearance_labels(pipeline(spark, tables_dir).raw)


def priority_mode_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline(spark, tables_dir).priority_fill


def cleaning_health_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline(spark, tables_dir).health


def quarantine_invalid_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows with reasons; both parts are written to their own tables."""
    p = pipeline(spark, tables_dir)
    bad, good = cleaning.split_quarantine(p.raw)
    out = new_run_dir(spark, "quarantine")
    bad.write.parquet(f"{out}/quarantined")
    good.write.parquet(f"{out}/accepted")
    return spark.read.parquet(f"{out}/quarantined")


def incident_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline(spark, tables_dir).current


def incident_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = pipeline(spark, tables_dir)
    out = new_run_dir(spark, "version_history")
    versions.version_history(p.cleaned).write.parquet(out)
    return spark.read.parquet(out)


def export_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.export_duplicates(pipeline(spark, tables_dir).raw)


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.status_transitions(versions.version_history(pipeline(spark, tables_dir).cleaned))


def long_tail_clearance_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.long_tail_clearance_audit(pipeline(spark, tables_dir).current)


# ---------------------------------------------------------------- history features

def build_incident_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = pipeline(spark, tables_dir)
    p.lookups  # the bundle is written alongside the history
    return p.history


def fit_feature_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline(spark, tables_dir).lookups


def _history_cols(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return pipeline(spark, tables_dir).history_full.select(*cols)


def incident_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history_cols(spark, tables_dir, "id", "hour", "weekday", "month", "is_weekend",
                         "is_rush_hour", "hour_sin", "hour_cos", "weekday_sin", "weekday_cos",
                         "time_index")


def incident_spatial_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history_cols(spark, tables_dir, "id", "lat_grid", "lon_grid", "geo_sector")


def cross_feature_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history_cols(spark, tables_dir, "id", "rush_X_weekday", "cause_X_corridor",
                         "rush_X_zone", "priority_X_cause")


def category_frequency_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    from roadpulse.operators.features import FREQUENCY_FEATURES
    return _history_cols(spark, tables_dir, "id", *FREQUENCY_FEATURES.keys())


def smoothed_closure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    from roadpulse.operators.features import RATE_FEATURES
    return _history_cols(spark, tables_dir, "id", *RATE_FEATURES.keys())


def hotspot_impact_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history_cols(spark, tables_dir, "id", "raw_hotspot", "impact_score", "hotspot_score")


# ---------------------------------------------------------------- reports

def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline(spark, tables_dir).history_full


def list_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active vehicle breakdowns, newest 500 (the list view's default query)."""
    return reports.list_incidents(_history(spark, tables_dir), status="active",
                                  event_cause="Vehicle_Breakdown", corridor=None, limit=500)


def incident_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.incident_hotspots(_history(spark, tables_dir))


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dashboard_kpis(_history(spark, tables_dir))


def dashboard_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dashboard_leaders(reports.incident_hotspots(_history(spark, tables_dir)))


def risk_badges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_badges(_history(spark, tables_dir))


def map_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.map_markers(_history(spark, tables_dir))


def hotspot_grouping_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hotspot_grouping_cube(_history(spark, tables_dir))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_hour_profile(_history(spark, tables_dir))


def monthly_cause_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_cause_trend(_history(spark, tables_dir))


def cause_corridor_closure_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = pipeline(spark, tables_dir)
    return reports.cause_corridor_closure_matrix(p.history_full, p.lookups)


def geo_sector_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = pipeline(spark, tables_dir)
    return reports.geo_sector_heatmap(p.history_full, p.lookups)


def vehicle_type_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vehicle_type_breakdown(_history(spark, tables_dir))


def planned_vs_unplanned_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.planned_vs_unplanned(_history(spark, tables_dir))


def impact_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.impact_band_distribution(_history(spark, tables_dir))


def clearance_percentiles_by_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.clearance_percentiles_by_cause(_history(spark, tables_dir))


def open_incident_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.open_incident_backlog(_history(spark, tables_dir))


def corridor_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.corridor_daily_series(_history(spark, tables_dir))


def station_rolling_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.station_rolling_workload(_history(spark, tables_dir))


def repeat_location_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.repeat_location_incidents(_history(spark, tables_dir))


def corridor_incident_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.corridor_incident_bursts(_history(spark, tables_dir))


def approx_clearance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_clearance_quantiles(_history(spark, tables_dir))


def approx_distinct_sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_sectors(_history(spark, tables_dir))


def approx_heavy_sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_sectors(_history(spark, tables_dir))


def hotspot_region_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.hotspot_regions(_history(spark, tables_dir))


def incident_spatial_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density clusters of incidents with valid coordinates (200 m, 10 points)."""
    pts = _history(spark, tables_dir).filter(F.col("coords_valid"))
    return spatial.density_clusters(pts, eps_km=0.2, min_pts=10)


def standby_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty places to wait, so that many past incidents lie within two kilometres of one."""
    return standby.standby_positions(_history(spark, tables_dir).filter("coords_valid"))


# ---------------------------------------------------------------- change over time

def lookup_bundle_drift(spark: SparkSession, tables_dir: str,
                        before: str = "2025-07-01T00:00:00Z") -> DataFrame:
    """How far each key's closure rate or share has moved since ``before``.

    Both lookup bundles are published tables; the older one is fitted on the
    rows modified before that time.
    """
    older = IncidentPipeline.for_tables(spark, tables_dir, modified_before=before)
    return features.compare_lookups(older.lookups, pipeline(spark, tables_dir).lookups)


def station_incident_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected incidents per police station and day: four weeks to come, and the last four as a test."""
    p = pipeline(spark, tables_dir)
    daily = materialize(lambda: forecast.daily_counts(p.history_full, "police_station"), spark,
                        "station_daily_counts", p.key)
    return forecast.forecast_daily_counts(daily, "police_station")
