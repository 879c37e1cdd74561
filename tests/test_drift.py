"""Drift of categories against plain counting."""

import random
from collections import Counter

import pytest

from roadpulse.operators.drift import category_drift


def test_drift_matches_counting(spark):
    rng = random.Random(6)
    rows = [(rng.choice([1, 2]), rng.choice(["a", "b", "B", None]), rng.choice("xyz")) for _ in range(80)]
    reference = [(0, rng.choice(["a", "b", "c"]), "q") for _ in range(50)]
    schema = "month int, p string, q string"
    table, known = spark.createDataFrame(rows, schema), spark.createDataFrame(reference, schema)
    found = {(r["month"], r["input"]): tuple(r)[2:] for r in category_drift(table, known, ["p", "q"], "month").collect()}
    expected = {}
    for month in (1, 2):
        for i, name in ((1, "p"), (2, "q")):
            now, before = Counter(r[i] for r in rows if r[0] == month), Counter(r[i] for r in reference)
            n = now.total()
            distance = sum(abs(now[v] / n - before[v] / 50) for v in now | before) / 2
            unseen = sum(k for v, k in now.items() if v not in before) / n
            expected[month, name] = (n, pytest.approx(distance), pytest.approx(unseen))
    assert found == expected
    assert {tuple(r)[3:] for r in category_drift(table, known.limit(0), ["p"], "month").collect()} == {(None, None)}
    assert category_drift(table.limit(0), known, ["p"], "month").count() == 0
