"""The synonym map and metric intervals against plain Python."""

import random

import numpy as np
from roadpulse.operators.synonyms import SynonymMap, find_synonyms
from roadpulse.session import new_run_dir


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_synonyms_match_brute_force(spark):
    rng = random.Random(2)
    counts = {"".join(rng.choices("abé", k=rng.randrange(1, 7))): rng.choice([1, 2, 9, 11, 30, 100, 130]) for _ in range(60)}
    rows = [(s,) for s, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    found = {r["spelling"]: (r["rows"], r["canonical"]) for r in find_synonyms(
        spark.createDataFrame(rows, "cause string"), "cause").collect()}

    def canonical(s):
        near = [o for o in counts if edits(s, o) <= 2 and counts[o] >= 10 * counts[s]]
        return canonical(min(near, key=lambda o: (-counts[o], o))) if near else s

    assert found == {s: (n, canonical(s)) for s, n in counts.items()}


def test_edited_synonyms_win_and_are_applied(spark):
    saved = SynonymMap(spark, new_run_dir(spark, "synonym-test"))
    rows = spark.createDataFrame([(1, "tree fal"), (2, "debri"), (3, None), (4, "protest")], "id int, event_cause string")
    assert [r["event_cause"] for r in saved.apply(rows).orderBy("id").collect()] == ["tree fal", "debri", None, "protest"]
    found = spark.createDataFrame([("tree fal", "tree_fall"), ("debri", "debris")], "spelling string, canonical string")
    saved.save_found(found)
    saved.set({"debri": "road_conditions"})
    saved.save_found(found)
    assert [r["event_cause"] for r in saved.apply(rows).orderBy("id").collect()] == [
        "tree_fall", "road_conditions", None, "protest"]
