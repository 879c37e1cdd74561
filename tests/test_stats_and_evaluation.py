import numpy as np
from pyspark.sql import functions as F

from roadpulse.operators import evaluation
from roadpulse.operators.stats import exact_percentiles, kth_cutoffs, ordered_positions, running_totals, value_counts


def test_exact_percentiles_with_hot_group(spark):
    rnd = np.random.default_rng(0)
    rows = [("hot", float(v)) for v in rnd.exponential(2.0, 3001)]
    rows += [("small", 1.0), ("small", 4.0), ("pair", 1.0), ("pair", 2.0), ("one", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"med": 0.5, "p90": 0.9}).collect()}
    for g in ["hot", "small", "pair", "one"]:
        vals = np.array([v for k, v in rows if k == g])
        assert got[g].n == len(vals)
        assert np.isclose(got[g].med, np.percentile(vals, 50))
        assert np.isclose(got[g].p90, np.percentile(vals, 90))


def test_ordered_positions_and_running_totals(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(200)], "k int, v double")
    pos = ordered_positions(df, [F.col("k").desc()]).collect()
    assert sorted((r.position, r.k) for r in pos) == [(i + 1, 199 - i) for i in range(200)]
    cum = running_totals(df, [F.col("k")], ["v"]).collect()
    want = np.cumsum([float(i % 7) for i in range(200)])
    assert all(np.isclose(r.cum_v, want[r.k]) for r in cum)


def brute_auc_ap(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    ap, prev_r = 0.0, 0.0
    for s in sorted(set(scores), reverse=True):
        tp = sum(1 for x, y in zip(scores, labels) if x >= s and y)
        fp = sum(1 for x, y in zip(scores, labels) if x >= s and not y)
        r = tp / len(pos)
        ap += (r - prev_r) * tp / (tp + fp)
        prev_r = r
    return auc, ap


def test_ranking_metrics_and_sweep(spark):
    rnd = np.random.default_rng(1)
    labels = rnd.random(300) < 0.3
    scores = np.round(np.clip(labels * 0.3 + rnd.random(300) * 0.7, 0, 1), 2)  # ties on purpose
    df = spark.createDataFrame([(float(s), bool(y)) for s, y in zip(scores, labels)],
                               "score double, label boolean")
    m = evaluation.ranking_metrics(df).first()
    auc, ap = brute_auc_ap(list(scores), list(labels))
    assert np.isclose(m.roc_auc, auc) and np.isclose(m.average_precision, ap)
    sweep = {round(r.threshold, 2): r for r in evaluation.threshold_sweep(df).collect()}
    assert len(sweep) == 80
    for t in [0.1, 0.29, 0.5, 0.89]:
        tp = int(sum(1 for s, y in zip(scores, labels) if s >= t and y))
        assert sweep[t].tp == tp
    best = [r for r in sweep.values() if r.is_best]
    top = max(r.f1 for r in sweep.values())
    assert len(best) == 1 and best[0].f1 == top
    assert best[0].threshold == min(r.threshold for r in sweep.values() if r.f1 == top)


def test_a_value_of_most_rows_fills_no_partition(spark):
    """Six of ten rows hold the same value; they are counted before they are dealt out."""
    df = spark.createDataFrame([("g", 0.82 if i % 10 < 6 else float(i)) for i in range(2000)], "g string, v double")
    parts = value_counts(df, ["g"], "v", partitions=8)
    assert parts.agg(F.sum("_c")).first()[0] == 2000
    assert max(r["count"] for r in parts.groupBy("_pid").count().collect()) < 300
    got = exact_percentiles(df, ["g"], "v", {"m": 0.5, "top": 1.0}).first()
    assert (got.n, got.m, got.top) == (2000, 0.82, 1999.0)


def test_cutoffs_have_the_exact_rank(spark):
    values = spark.range(877).select(F.lit("a").alias("g"), F.xxhash64("id").alias("v"))
    found = kth_cutoffs(values, ["g"], "v", [0.2, 0.8]).first()["cutoffs"]
    ordered = [r.v for r in values.orderBy("v").collect()]
    assert found == [int(float(ordered[175])), int(float(ordered[701]))]
