"""Near-duplicate components against brute force on small made-up texts."""

import random
import re

import numpy as np
import pytest

from roadpulse.llm.near_duplicates import link_sets, near_duplicate_components


def made_up_texts():
    """Families of edited copies, texts that share a passage only, short, empty and null texts."""
    rng = random.Random(11)
    shared = [f"s{i}" for i in range(40)]
    texts = []
    for family in range(12):
        base = [f"F{family}w{rng.randint(0, 500)}" for _ in range(rng.choice([8, 40, 120]))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"e{rng.random()}"
            texts.append(rng.choice([" ", "\n"]).join(copy))
        texts.append(" ".join(shared + base))
    texts += ["one two", "ONE two", "two one", "", " \n", None, "a b c d e", "a b c d e f", texts[0].upper()]
    rng.shuffle(texts)
    return list(enumerate(texts))


def by_brute_force(rows):
    sets = {}
    for i, text in rows:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                if (component[i] > component[j] and sets[i] and sets[j]
                        and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])):
                    component[i] = component[j]
                    changed = True
    return {i: (len(sets[i]), component[i]) for i in sets}


@pytest.mark.parametrize("block", [4000, 5])
def test_components_match_brute_force(spark, block):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"])
             for r in near_duplicate_components(docs, block=block).collect()}
    assert found == by_brute_force(rows)


def test_tree_loses_no_link():
    """Random overlapping sets: the tree's components equal those of all pairs."""
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2 ** 63, 400, dtype=np.uint64)
    sets = []
    for _ in range(60):
        base = rng.choice(pool, rng.integers(5, 60), replace=False)
        for _ in range(rng.integers(1, 6)):
            keep = base[rng.random(len(base)) < 0.93]
            sets.append(np.unique(np.append(keep, rng.choice(pool, 2))))
    found = link_sets(sets, np.arange(len(sets)))
    component = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            common = len(np.intersect1d(sets[i], sets[j]))
            if 4 * common >= 3 * (len(sets[i]) + len(sets[j]) - common):
                a, b = component[i], component[j]
                component = [min(a, b) if c in (a, b) else c for c in component]
    assert len(set(zip(found, component, strict=True))) == len(set(found)) == len(set(component))


def test_null_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(3, "a b c"), (3, "a b c"), (None, "a b c"), (5, "a b c"), (7, None)],
                                 "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["component_id"]) for r in near_duplicate_components(docs).collect())
    assert found == [(0, None), (3, 3), (3, 3), (5, 3), (7, 7)]
    assert near_duplicate_components(docs.limit(0)).count() == 0


@pytest.mark.parametrize("blank", ["", " \n"])
def test_blank_text_under_the_id_of_a_text_with_neighbours(spark, blank):
    words = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, words), (2, f"{words} end"), (1, blank)], "doc_id long, text string")
    found = sorted(tuple(r) for r in near_duplicate_components(docs).collect())
    assert found == [(1, 0, 1), (1, 36, 1), (2, 37, 1)]
