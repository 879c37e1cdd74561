"""SimHash groups, spelling variants and whitening against brute force on small made-up rows."""

import random
import re

import numpy as np
import pytest
import xxhash

from roadpulse.llm import simhash, spelling, whitening


def fingerprint(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(items, linked):
    """items: (id, value) in any order; the smallest id that links between values lead to, by id."""
    component = dict.fromkeys(i for i, _ in items)
    for start, value in sorted(items):
        waiting = [(start, value)] if component[start] is None else []
        while waiting:
            i, value = waiting.pop()
            if component[i] is None:
                component[i] = start
                waiting += [(j, other) for j, other in items if component[j] is None and linked(value, other)]
    return component


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = ["", None, " \n", "one", "ONE", "one two", "née\tÉté x y", "a b c a b c a b c"]
    for _ in range(12):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice([5, 60, 400]))]
        for _ in range(rng.randrange(1, 9)):
            words[rng.randrange(len(words))] = f"x{rng.random()}"
            texts.append(rng.choice([" ", "\r\n "]).join(words))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, FINGERPRINT int").repartition(3)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.group_by_fingerprint(docs).collect()}
    prints = [(i, fingerprint(t)) for i, t in rows]
    groups = smallest_reachable(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    assert found == {i: (f"{p:016x}", groups[i]) for i, p in prints}


def test_shards_lose_no_link(spark):
    """Clusters of close fingerprints, dealt over many shards, against all pairs."""
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2 ** 64, 60, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3000, 3), dtype=np.uint64), axis=1)
    prints = np.unique(np.append(rng.choice(centres, 3000) ^ flips, rng.integers(0, 2 ** 64, 500, dtype=np.uint64)))
    tree = simhash.build_tree(prints[::4], 20)
    members = {}
    for shard, own, home in simhash.to_shards(tree, prints, np.ones(len(prints), bool)):
        members[shard] = (own, home)
    assert len(members) > 30
    assert sum(home.sum() for _, home in members.values()) == len(prints)
    met = set()
    for own, home in members.values():
        a, b = np.nonzero(np.bitwise_count(own[home][:, None] ^ own) <= 2)
        met |= set(zip(np.minimum(own[home][a], own[b]).tolist(), np.maximum(own[home][a], own[b]).tolist(), strict=True))
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 2)
    assert met == {(x, y) for x, y in zip(prints[a].tolist(), prints[b].tolist(), strict=True) if x <= y}
    root = simhash.linked_roots(prints[:2000], prints[2000:])
    close = (a < 2000) | (b < 2000)
    assert (root[a[close]] == root[b[close]]).all()


def test_simhash_of_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "A b c d"), (7, "A b c d"), (None, "other words here")],
                                 "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in simhash.group_by_fingerprint(docs).collect())
    assert found == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert simhash.group_by_fingerprint(docs.limit(0)).count() == 0


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_groups_match_brute_force(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abé", k=rng.randrange(3, 9))) for _ in range(300)]
    counts = {w: rng.choice([1, 2, 3, 4, 7, 9, 20, 50]) for w in words}
    rows = [(w, None) for w, n in counts.items() for _ in range(n)] + [(None, 1)]
    found = {r["word"]: tuple(r) for r in spelling.group_spellings(
        spark.createDataFrame(rows, "word string, n int")).collect()}
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((v for v in kept if one_edit_apart(w, v)), key=lambda v: (-kept[v], v)) for w in kept}
    form = {w: v[0] if v and kept[v[0]] >= 2 * kept[w] else None for w, v in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    assert found == {w: (w, form[w], root(w), kept[w], len(near[w]), kept.get(form[w])) for w in kept}
    assert any(form[w] and form[form[w]] for w in kept)  # some forms have a form themselves


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été d'ÉTÉ x2y Ā Zoë!"), (2, None), (3, "")], "doc_id long, text string")
    assert [r["word"] for r in spelling.words_of(docs).collect()] == ["Été", "d", "ÉtÉ", "x", "y", "zoë"]
    assert spelling.group_spellings(spelling.words_of(docs).limit(0)).count() == 0


@pytest.mark.parametrize("dims", [3, 40])
def test_whitening_matches_a_full_decomposition(spark, dims):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, dims)) * np.linspace(2, 1, dims) + 0.3).astype(np.float32).tolist()
    rows = [(i, v, 0) for i, v in enumerate([*vectors, *vectors[:40], None, [], [None] * dims, [float("nan")] * dims,
                                             [float("inf")] * dims, [1.0]])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(4)
    found = whitening.whiten_embeddings(table, width=12).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(256 * np.array([*vectors, *vectors[:40]], float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums, count = len(fit), fit.sum(axis=0), min(4, dims)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:count], axes[:, ::-1][:, :count]
    assert found["vec_id"].tolist() == np.repeat(np.arange(340), count).tolist()
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    assert found["deviation"].tolist() == np.repeat(((n * x - sums) ** 2).sum(axis=1), count).tolist()
    expected = (x - sums / n) @ axes / np.sqrt(values)
    whitened = found["whitened"].to_numpy().reshape(-1, count)
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-8)
    assert np.allclose(found["explained"].to_numpy()[:count], values / np.trace(np.cov(fit.T, bias=True)))


def test_whitening_without_variance_or_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found = whitening.whiten_embeddings(table).collect()
    assert [(r["vec_id"], r["component"], r["deviation"], r["whitened"]) for r in sorted(found)] == [
        (1, 1, 0, None), (1, 2, 0, None), (2, 1, 0, None), (2, 2, 0, None)]
    assert whitening.whiten_embeddings(table.limit(0)).count() == 0
