import datetime as dt

from pyspark.sql import functions as F

from roadpulse.operators import features
from roadpulse.plans import jobs
from roadpulse.plans.history import IncidentPipeline


def test_lookup_drift(spark, tiny):
    drift = jobs.lookup_bundle_drift(spark, tiny)
    older = IncidentPipeline.for_tables(spark, tiny, modified_before="2025-07-01T00:00:00Z").lookups
    newer = IncidentPipeline.for_tables(spark, tiny).lookups
    assert drift.filter("old_value is not null").count() == older.count() > 2
    assert drift.filter("new_value is not null").count() == newer.count()
    assert drift.count() == drift.select("feature", "key").distinct().count()
    same = features.compare_lookups(newer, newer)
    assert same.count() == newer.count() == same.filter("value_change = 0").count()
    swapped = features.compare_lookups(newer, older).select(
        "feature", "key", F.col("new_n").alias("old_n"), F.col("old_n").alias("new_n"),
        F.col("new_value").alias("old_value"), F.col("old_value").alias("new_value"),
        (-F.col("value_change")).alias("value_change"))
    assert swapped.exceptAll(drift).count() == 0
