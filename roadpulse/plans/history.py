"""The history build: raw export -> cleaned -> current state -> featurised history.

``IncidentPipeline`` wires the operators together for one incident export and
materialises the tables other jobs read (current state, history, lookup
bundle) below the session's work area, keyed by a fingerprint of the export
and the settings, so that every job of a session shares one build and a changed
export or setting is rebuilt.  Each table is read back from its written files, which cuts lineage.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.timeparse import parse_utc
from roadpulse.operators import cleaning, features, versions
from roadpulse.operators.features import FREQUENCY_FEATURES, RATE_FEATURES
from roadpulse.session import materialize, source_fingerprint
from roadpulse.sources.tables import read_incident_export, table_path

HISTORY_COLUMNS = [
    "id", "event_type", "event_cause", "priority", "status", "corridor", "police_station", "zone",
    "latitude", "longitude", "requires_road_closure", "start_datetime", "clearance_time_hr",
    "coords_valid", "hour", "weekday", "month", "is_weekend", "is_rush_hour", "hour_sin",
    "hour_cos", "weekday_sin", "weekday_cos", "time_index", "lat_grid", "lon_grid", "geo_sector",
    "rush_X_weekday", "cause_X_corridor", "rush_X_zone", "priority_X_cause",
    *FREQUENCY_FEATURES.keys(), *RATE_FEATURES.keys(), "impact_score", "hotspot_score",
]
# Extra history columns kept in the stored table for reports.
HISTORY_EXTRA = ["closed_datetime", "modified_datetime", "veh_type", "has_valid_clearance",
                 "clearance_time_excluded_long_tail", "raw_hotspot"]

LOOKUP_COLUMNS = ["feature", "key", "n", "positives", "value"]


def featurise(base: DataFrame, lookups: DataFrame,
              config: features.FeatureConfig = features.DEFAULT_FEATURES) -> DataFrame:
    """Apply fitted lookups to keyed base rows and score hotspot and impact."""
    g = lookups.filter(F.col("feature") == "global_closure_rate").select("value").scalar()
    m = lookups.filter(F.col("feature") == "hotspot_max_ref").select("value").scalar()
    df = features.apply_lookups(base, lookups, missing_rate=g, missing_freq=F.lit(0.0))
    df = df.withColumn("raw_hotspot", features.raw_hotspot(config))
    return df.withColumns(features.score_columns(F.col("raw_hotspot"), m, F.col("priority"), config))


def keyed_base(current: DataFrame,
               config: features.FeatureConfig = features.DEFAULT_FEATURES) -> DataFrame:
    """History base rows (valid start) with time, grid and interaction keys."""
    base = current.filter(F.col("has_valid_start"))
    base = features.add_time_features(base, "start_datetime", config)
    base = features.add_spatial_features(base, config)
    return features.add_cross_keys(base)


def fit_lookups(base: DataFrame, config: features.FeatureConfig = features.DEFAULT_FEATURES
                ) -> DataFrame:
    """Lookup bundle without the hotspot reference row."""
    glob = features.global_rate(base)
    g = glob.select("value").scalar()
    values = features.lookup_values(features.keyed_counts(base), features.key_totals(base).scalar(), g, config)
    glob_row = glob.select(F.lit("global_closure_rate").alias("feature"),
                           F.lit(None).cast("string").alias("key"), "n", "positives", "value")
    return values.unionByName(glob_row)


def hotspot_row(history: DataFrame) -> DataFrame:
    return features.hotspot_max_ref(history).select(
        F.lit("hotspot_max_ref").alias("feature"), F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("bigint").alias("positives"),
        "value")


class IncidentPipeline:
    """Shared build of the incident tables for one export.

    ``modified_before`` (a time with its zone) leaves out rows modified later or at no
    known time: the build as it was then.
    """

    def __init__(self, spark: SparkSession, export_path: str, fmt: str = "parquet",
                 cleaning_config: cleaning.CleaningConfig = cleaning.DEFAULT_CLEANING,
                 feature_config: features.FeatureConfig = features.DEFAULT_FEATURES,
                 modified_before: str | None = None):
        self.spark = spark
        self.export_path = export_path
        self.fmt = fmt
        self.cleaning_config = cleaning_config
        self.feature_config = feature_config
        self.modified_before = modified_before
        settings = repr((fmt, cleaning_config, feature_config, modified_before))
        self.key = "-".join([source_fingerprint(spark, export_path),
                             hashlib.sha1(settings.encode()).hexdigest()[:8]])

    @classmethod
    def for_tables(cls, spark: SparkSession, tables_dir: str, **settings) -> "IncidentPipeline":
        return cls(spark, table_path(tables_dir, "incidents"), **settings)

    @property
    def raw(self) -> DataFrame:
        rows = read_incident_export(self.spark, self.export_path, self.fmt)
        if self.modified_before is None:
            return rows
        return rows.filter(parse_utc("modified_datetime") < F.lit(self.modified_before).cast("timestamp"))

    @cached_property
    def priority_fill(self) -> DataFrame:
        return materialize(lambda: cleaning.priority_mode(self.raw, self.cleaning_config), self.spark,
                           "priority_fill", self.key)

    @cached_property
    def cleaned(self) -> DataFrame:
        return materialize(
            lambda: cleaning.clean_incidents(self.raw, self.cleaning_config, self.priority_fill),
            self.spark, "cleaned_incidents", self.key)

    @cached_property
    def current(self) -> DataFrame:
        return materialize(lambda: versions.current_state(self.cleaned), self.spark,
                           "incident_current_state", self.key)

    @cached_property
    def health(self) -> DataFrame:
        return materialize(lambda: cleaning.cleaning_health(self.raw, self.cleaned, self.current), self.spark,
                           "cleaning_health", self.key)

    @cached_property
    def base(self) -> DataFrame:
        return materialize(lambda: keyed_base(self.current, self.feature_config), self.spark,
                           "history_base", self.key)

    @cached_property
    def lookups_without_ref(self) -> DataFrame:
        return materialize(lambda: fit_lookups(self.base, self.feature_config), self.spark,
                           "lookups_fitted", self.key)

    def _unscaled_history(self) -> DataFrame:
        placeholder = self.lookups_without_ref.unionByName(
            self.spark.createDataFrame([("hotspot_max_ref", None, None, None, 1.0)],
                                       "feature string, key string, n bigint, positives bigint, "
                                       "value double"))
        return featurise(self.base, placeholder, self.feature_config)

    def _scaled_history(self) -> DataFrame:
        # Raw hotspot does not depend on the reference maximum; compute it
        # first, then rescale with the true maximum.
        unscaled = materialize(self._unscaled_history, self.spark, "history_unscaled", self.key)
        m = features.hotspot_max_ref(unscaled).select("value").scalar()
        df = unscaled.withColumns(features.score_columns(
            F.col("raw_hotspot"), m, F.col("priority"), self.feature_config))
        return df.select(*HISTORY_COLUMNS, *HISTORY_EXTRA)

    @cached_property
    def history_full(self) -> DataFrame:
        return materialize(self._scaled_history, self.spark, "history", self.key)

    @property
    def history(self) -> DataFrame:
        return self.history_full.select(*HISTORY_COLUMNS)

    @cached_property
    def lookups(self) -> DataFrame:
        return materialize(
            lambda: self.lookups_without_ref.unionByName(hotspot_row(self.history_full))
            .select(*LOOKUP_COLUMNS), self.spark, "lookups", self.key)
