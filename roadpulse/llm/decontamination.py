"""Search for benchmark passages in a corpus.

A prefix-filtered set join.  The tokens of each benchmark window are ordered by
how rare they are in the corpus.  A document that contains the whole window
contains its rarest token, so this one-token prefix is all that has to be
joined.  Where it occurs, its place in the window gives the only possible start
(positional bound), the window must fit into the document (length bound), and
the words are then compared exactly.

The benchmark is joined in blocks of a fixed number of windows, so a task's
memory does not depend on the benchmark's size.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tasks import add_columns
from roadpulse.llm.textarrays import chunks, covered
from roadpulse.session import new_run_dir

# Lower-cases A-Z and turns all ASCII characters but letters and digits into spaces.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
              for c in range(256))
BLOCK_WINDOWS = 200_000


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of letters, digits and all characters beyond ASCII."""
    return (text or "").encode().translate(_FOLD).split()


def benchmark_windows(benchmark: DataFrame, item: str, text: str, width: int) -> DataFrame:
    """Distinct windows of ``width`` words of all items, each with the items that hold it.

    An item with fewer words is one window; one without words has none.
    """
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).cast("string").alias("text"))

    def run(batches):
        for part in chunks(batches, "text"):
            items, windows = [], []
            for name, body in zip(part.column("item").to_pylist(), part.column("text").to_pylist(), strict=True):
                words = words_of(body)
                found = {b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} - {b""}
                items += [name] * len(found)
                windows += found
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(windows, pa.binary())],
                                             ["item", "window"])

    return (rows.mapInArrow(run, "item string, window binary").groupBy("window")
            .agg(F.collect_set("item").alias("items")))


def word_counts(docs: DataFrame, text: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of the vocabulary occurs in all documents."""
    def run(batches):
        counts = Counter()
        for part in chunks(batches, text):
            for body in part.column(text).to_pylist():
                counts.update(vocabulary.intersection(words := words_of(body)) and words)
            counts = Counter({w: n for w, n in counts.items() if w in vocabulary})
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()),
                                          pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts = docs.select(text).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counts.collect()}  # no more rows than the vocabulary


def _index(windows: list, rarity: dict[bytes, int]) -> dict:
    """Rarest word -> (its place in a window, words of the window) -> {window: items}."""
    index = defaultdict(lambda: defaultdict(dict))
    for row in windows:
        words = tuple(bytes(row["window"]).split(b" "))
        rarest = min(words, key=lambda w: (rarity.get(w, 0), w))
        if rarest in rarity:  # else the corpus cannot hold the window
            index[rarest][words.index(rarest), len(words)][words] = row["items"]
    return {word: dict(places) for word, places in index.items()}


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                   item_text: str = "text", width: int = 13, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Add n_words, n_hit (words inside a benchmark window) and items (ids, sorted as strings).

    Null and empty texts have no words and no hits.  Items with a null id are
    ignored.  Input columns named like an added one are replaced.
    """
    spark = docs.sparkSession
    windows = benchmark_windows(benchmark.filter(F.col(item).isNotNull()), item, item_text, width)
    path = new_run_dir(spark, "benchmark-windows")
    windows.write.parquet(path)
    windows = spark.read.parquet(path)
    blocks = -(-windows.count() // block_windows) or 1
    found = docs.withColumns({"n_words": F.lit(0).cast("long"), "_hits": F.array().cast("array<int>"),
                              "items": F.array().cast("array<string>")})
    for block in range(blocks):
        rows = windows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).collect()  # one block at most
        vocabulary = {w for r in rows for w in bytes(r["window"]).split(b" ")}
        index = spark.sparkContext.broadcast(_index(rows, word_counts(docs, text, vocabulary)))
        found = _mark(found, text, index)
        if blocks > 1:  # so that no task holds more than one block's index
            path = new_run_dir(spark, "benchmark-hits")
            found.write.parquet(path)
            found = spark.read.parquet(path)
            index.unpersist()
    return found.withColumn("n_hit", F.size("_hits").cast("long")).drop("_hits")


def _mark(docs: DataFrame, text: str, index) -> DataFrame:
    def run(part):
        anchors = index.value
        counts, hits, items = [], [], []
        for body, old_hits, old_items in zip(part.column(text).to_pylist(), part.column("_hits").to_pylist(),
                                             part.column("items").to_pylist(), strict=True):
            words = words_of(body)
            starts, ends, names = [], [], set(old_items)
            for at in [i for i, word in enumerate(words) if word in anchors]:
                for (place, width), windows in anchors[words[at]].items():
                    start = at - place
                    if start >= 0 and start + width <= len(words):
                        held = windows.get(tuple(words[start:start + width]))
                        if held:
                            starts.append(start)
                            ends.append(start + width)
                            names.update(held)
            counts.append(len(words))
            if starts:
                mask = covered(np.array(starts), np.array(ends), len(words))
                mask[old_hits] = True
                old_hits = np.flatnonzero(mask)
            hits.append(old_hits)
            items.append(sorted(names))
        return [counts, pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]

    return add_columns(docs, text, "n_words long, _hits array<int>, items array<string>", run)
