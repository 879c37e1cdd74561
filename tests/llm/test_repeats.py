"""Repeated passages and substrings against brute force on small made-up texts."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from roadpulse.llm import suffixes
from roadpulse.llm.passages import remove_repeated_passages
from roadpulse.llm.suffixes import remove_repeated_substrings

SCHEMA = "doc_id long, text string, n_removed string"  # the last clashes with an output's name


def made_up_texts():
    """Rows with copies, overlapping passages, repeats inside a text, nulls and empty texts."""
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(40)] + ["a", "b"]
    passages = [[rng.choice(words) for _ in range(rng.randint(15, 60))] for _ in range(12)]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(0, 4)):
            passage = rng.choice(passages)
            a, b = sorted(rng.choices(range(len(passage) + 1), k=2))
            parts += rng.choice([passage, passage[a:b], [rng.choice(words) for _ in range(25)]])
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    texts += [texts[0], texts[3], None, "", " ", "a " * 100, "b " * 100, "a " * 70, "word", texts[5] + " end"]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return list(zip(ids, texts, strict=True))


def passages_by_brute_force(rows, span):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        removed = set()
        for i in range(len(words) - span + 1):
            window = tuple(words[i:i + span])
            if window in seen:
                removed.update(range(i, i + span))
            seen.add(window)
        result[doc_id] = (" ".join(w for i, w in enumerate(words) if i not in removed), len(words), len(removed))
    return result


def substrings_by_brute_force(rows, span):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        strings = [data[i:i + span] for i in range(len(data) - span + 1)]
        removed = {k for i, s in enumerate(strings) if s in seen for k in range(i, i + span)}
        seen.update(strings)
        result[doc_id] = (bytes(b for i, b in enumerate(data) if i not in removed), len(data), len(removed),
                          sum(i - 1 not in removed for i in removed))
    return result


@pytest.mark.parametrize("partitions", [1, 7])
def test_passages_match_brute_force(spark, partitions):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(partitions)
    found = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"])
             for r in remove_repeated_passages(docs).collect()}
    assert found == passages_by_brute_force(rows, 20)


@pytest.mark.parametrize(("partitions", "many"), [(1, 1000), (7, 1000), (1, 1), (7, 1)])
def test_substrings_match_brute_force(spark, partitions, many):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(partitions)
    found = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"])
             for r in remove_repeated_substrings(docs, many=many).collect()}
    assert found == substrings_by_brute_force(rows, 50)


def test_different_passages_around_one_phrase_stay(spark):
    # Made up so that the hashes of both texts agree in their upper 32 bits.
    phrase = "all rights to this text are with its author and every copy of it needs leave in writing number"
    rows = [(1, f"{phrase} 100817", ""), (2, f"{phrase} 146743", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(2, "doc_id")
    assert {r["doc_id"]: r["text"] for r in remove_repeated_passages(docs).collect()} == {r[0]: r[1] for r in rows}


def test_strings_around_a_frequent_line_are_spread():
    line, n = "Subscribe to our newsletter", 500
    texts = [f"{i * 7919:025d}{line}{i * 104729:025d}" for i in range(n)]
    starts, stops = ([[v] for v in [x] * n] for x in (0, len(texts[0])))
    part = pa.RecordBatch.from_arrays(
        [pa.array(texts), pa.array(range(n)), pa.array([0] * n), pa.array(starts), pa.array(stops),
         pa.array([[1]] * n), pa.array([[True]] * n)], ["text", "_doc", "_copy", "starts", "stops", "keys", "many"])
    keys = Counter(k for records in suffixes._suffixes(part, 50) for k in records["key"].to_pylist())
    assert sum(keys.values()) > n and max(keys.values()) < n / 10


def test_different_strings_around_one_phrase_stay(spark):
    # Made up so that the hashes of both texts agree in their upper 32 bits but for the lowest of these.
    phrase = "All right reserved, also for copies, Number"
    rows = [(1, f"{phrase} 000818", ""), (2, f"{phrase} 001843", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(2, "doc_id")
    assert {r["doc_id"]: r["kept"].decode() for r in remove_repeated_substrings(docs).collect()} == {
        r[0]: r[1] for r in rows}


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_substrings])
def test_null_ids_repeated_rows_and_empty_tables(spark, remove):
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(4, text, ""), (4, text, ""), (None, text, ""), (None, None, None)], SCHEMA)
    removed = sorted((r["doc_id"] or -1, r["n_removed"] > 0) for r in remove(docs).collect())
    assert removed == [(-1, False), (-1, False), (4, True), (4, True)]  # a null id comes first
    assert remove(docs.limit(0)).count() == 0
