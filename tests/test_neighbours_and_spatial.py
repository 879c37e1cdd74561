import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from roadpulse.operators import spatial


def make_candidates(spark, n=600, seed=7):
    """Made-up incidents: a dense pile at one spot, clusters, scattered points, far outliers."""
    rnd = random.Random(seed)
    rows = []
    causes = ["accident", "vehicle_breakdown", "protest"]
    for i in range(n):
        kind = i % 6
        if kind == 0:
            lat, lon = 12.97, 77.59  # many incidents at exactly one position
        elif kind in (1, 2):
            lat, lon = 12.9 + rnd.gauss(0, 0.01), 77.5 + rnd.gauss(0, 0.01)
        elif kind == 5 and i % 60 == 5:
            lat, lon = 0.0, 77.5  # out-of-box position
        else:
            lat, lon = rnd.uniform(12.4, 13.6), rnd.uniform(77.0, 78.2)
        rows.append((f"I{i:05d}", lat, lon, rnd.choice(causes), rnd.choice(["C1", "C2", None])))
    return spark.createDataFrame(rows, "id string, latitude double, longitude double, "
                                        "event_cause string, corridor string")


def test_connected_components_chain(spark):
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)] +
                                  [("x1", "x2")], "src string, dst string")
    verts = edges.select(F.col("src").alias("v")).union(edges.select("dst")).distinct() \
        .union(spark.createDataFrame([("lonely",)], "v string"))
    comp = {r.v: r.component for r in spatial.connected_components(verts, edges).collect()}
    assert all(comp[f"n{i:03d}"] == "n000" for i in range(41))
    assert comp["x2"] == "x1" and comp["lonely"] == "lonely"


def test_crowded_cells_are_linked_without_comparing_their_points(spark, monkeypatch):
    side = 0.99 * 0.2 / spatial.KM_PER_DEGREE / 2 ** 0.5
    pts = [(f"{c}{i:03d}", (10300 + c + 0.1 + 0.8 * i / 400) * side, (62000 + 0.1 + 0.8 * (i * 7 % 400) / 400) * side)
           for c in (0, 1) for i in range(400)]
    links = spatial.connected_components
    seen = []
    monkeypatch.setattr(spatial, "connected_components", lambda v, e: seen.append(e.count()) or links(v, e))
    found = spatial.density_clusters(spark.createDataFrame(pts, "id string, latitude double, longitude double"), 0.2, 10)
    assert {(r.is_core, r.cluster_id) for r in found.collect()} == {(True, "0000")}
    assert seen == [1, 1]  # the facing points link the cells, and nothing is left to compare
