"""Durations of open incidents, and concordance against all pairs."""

import random
from datetime import datetime

from pyspark.sql import functions as F

from roadpulse.operators.survival import concordance, known_durations


def test_concordance_matches_all_pairs(spark):
    rng = random.Random(1)
    rows = [(float(rng.randrange(12)), float(rng.randrange(1, 9)), rng.random() < 0.6) for _ in range(150)]
    pairs = [(a, b) for a in rows for b in rows if a is not b and a[2] and (b[1] > a[1] or b[1] == a[1] and not b[2])]
    share = sum((b[0] > a[0]) + (b[0] == a[0]) / 2 for a, b in pairs) / len(pairs)
    table = spark.createDataFrame(rows, "expected double, hours double, cleared boolean").repartition(3)
    assert abs(concordance(table, F.col("expected")).first()[0] - share) < 1e-12
    assert concordance(table.filter("not cleared"), F.col("expected")).first()[0] is None
    assert concordance(table.limit(0), F.col("expected")).first()[0] is None
    assert concordance(table, F.lit(1.0)).first()[0] == 0.5


def test_open_incidents_last_until_last_seen(spark):
    def day(n):
        return datetime(2024, 1, n)

    rows = [("cleared", "closed", day(1), day(2), day(1), True, 3.0), ("open", "active", day(1), None, day(2), False, None),
            ("long open", "active", day(1), None, day(9), False, None), ("never seen", "active", day(1), None, None, False, None),
            ("closed without time", "closed", day(1), None, day(2), False, None),
            ("closed late", "active", day(1), day(9), day(9), False, None)]
    found = known_durations(spark.createDataFrame(
        rows, "id string, status string, start_datetime timestamp, closed_datetime timestamp, modified_datetime timestamp, "
              "has_valid_clearance boolean, clearance_time_hr double")).collect()
    assert {r["id"]: (r["hours"], r["cleared"]) for r in found} == {
        "cleared": (3.0, True), "open": (24.0, False), "long open": (24.0, False)}
