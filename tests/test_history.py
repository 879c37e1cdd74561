import math

import pandas as pd
from pyspark.sql import functions as F

from roadpulse.operators.features import FREQUENCY_FEATURES, RATE_FEATURES
from roadpulse.plans.history import IncidentPipeline, fit_lookups


def test_frequencies_sum_to_one(spark, tiny):
    p = IncidentPipeline.for_tables(spark, tiny)
    h = p.history_full
    for feature, key in FREQUENCY_FEATURES.items():
        total = h.filter(F.col(key).isNotNull()).groupBy(key).agg(F.first(feature).alias("f")) \
            .agg(F.sum("f")).first()[0]
        assert math.isclose(total, 1.0, rel_tol=1e-9), feature


def test_rates_match_brute_force(spark, tiny):
    p = IncidentPipeline.for_tables(spark, tiny)
    h = p.history_full.toPandas()
    y = h.requires_road_closure.astype(int)
    g = y.mean()
    for feature, key in RATE_FEATURES.items():
        stats = pd.DataFrame({"k": h[key], "y": y}).groupby("k")["y"].agg(["sum", "count"])
        for row in h.sample(40, random_state=1).itertuples():
            k = getattr(row, key)
            if k is None:
                want = g
            else:
                s, n = stats.loc[k]
                want = (s + 12 * g) / (n + 12)
            assert math.isclose(getattr(row, feature), want, rel_tol=1e-12), feature


def test_scores_in_range_and_time_index(spark, tiny):
    h = IncidentPipeline.for_tables(spark, tiny).history_full
    r = h.agg(F.min("hotspot_score"), F.max("hotspot_score"), F.min("impact_score"),
              F.max("impact_score"), F.min("time_index"), F.max("time_index")).first()
    assert 0 <= r[0] <= r[1] <= 10 and 0 <= r[2] <= r[3] <= 200 and 0 <= r[4] <= r[5] <= 167


def test_history_rows_are_current_with_valid_start(spark, tiny):
    p = IncidentPipeline.for_tables(spark, tiny)
    assert p.history.count() == p.current.filter("has_valid_start").count()
    assert p.history.select("id").distinct().count() == p.history.count()


def test_lookups_global_rows(spark, tiny):
    p = IncidentPipeline.for_tables(spark, tiny)
    lk = {r.feature: r for r in p.lookups.filter(F.col("key").isNull()).collect()}
    assert set(lk) == {"global_closure_rate", "hotspot_max_ref"}
    assert lk["global_closure_rate"].n == p.history.count()


def test_lookup_fit_unpivots_the_history_once(spark, tiny):
    base = IncidentPipeline.for_tables(spark, tiny).base
    plan = fit_lookups(base)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 2  # the history by key column, and the counts by feature
