"""Near-duplicate documents: a Jaccard similarity join over word n-grams with signature trees.

Two documents are linked if their sets of ``width``-word shingles have a
Jaccard similarity of ``threshold`` or more; the result is the connected
components of the links.

* Documents with the same set are one node from the start, however many.
* Nodes that share a min-hash band come into one neighbourhood.  With 40 bands
  of 3 hashes, a pair at similarity 0.75 misses all bands with a probability of
  3e-10, and pairs above it far less; so neighbourhoods lose no links.
* In a neighbourhood, a signature tree finds the links.  Its leaves are the
  documents, ordered by their smallest hashes; each node holds the OR of the
  token bitmaps below it and the range of set sizes.  Pairs of nodes are walked
  from the root down, and dropped when even their common bits and best sizes
  could not reach the threshold, or when all below are linked already.  What is
  left is compared exactly.

A neighbourhood with more than ``BLOCK`` documents is split into blocks.  Each
block also gets the neighbourhood's smallest document, which joins the copies of
a large family across blocks.  The few documents that are not part of that
family are then compared with every block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import spans
from roadpulse.llm.textarrays import RangeHash, chunks, mix, text_bytes, word_hashes, word_spans
from roadpulse.operators.components import smallest_members
from roadpulse.session import new_run_dir

WIDTH, BANDS, ROWS = 5, 40, 3
BLOCK = 4000
_FANOUT = 8
_MAX_BITS = 1 << 16
_SALTS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _lowered(data: np.ndarray) -> np.ndarray:
    return data + np.uint8(32) * ((data >= 65) & (data <= 90))


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text's begin.

    Words are lower-cased in A-Z.  A text with fewer words has one shingle, all
    its words; one without words has none.
    """
    data, offsets = text_bytes(texts)
    data = _lowered(data)
    starts, ends, of_row = word_spans(data, offsets)
    words = np.diff(of_row)
    counts = np.where(words >= width, words - width + 1, np.minimum(words, 1))
    begins = np.cumsum(counts) - counts
    row = np.repeat(np.arange(len(words)), counts)
    at = of_row[row] + np.arange(len(row)) - begins[row]
    shingles = RangeHash(word_hashes(data, starts, ends)).of(at, np.minimum(at + width, of_row[row + 1]))
    order = np.lexsort((shingles, row))
    shingles, row = shingles[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
    return shingles[new], np.searchsorted(row[new], np.arange(len(words) + 1))


def signatures(docs: DataFrame, doc_id: str, text: str, width: int = WIDTH) -> DataFrame:
    """Per row: doc_id, n_shingles, two hashes of the set, and its band keys (null if it is empty)."""
    def run(batches):
        for part in chunks(batches, "text"):
            shingles, begins = shingle_sets(part.column("text"), width)
            sizes = np.diff(begins)
            full = np.flatnonzero(sizes)
            sets = [RangeHash(v).of(begins[:-1], begins[1:]).view(np.int64) for v in (shingles, mix(shingles))]
            keys = np.zeros((len(full), BANDS), np.uint64)
            if len(full):
                for i, salt in enumerate(_SALTS):
                    low = np.minimum.reduceat((shingles ^ (shingles >> np.uint64(29))) * salt, begins[:-1][full])
                    keys[:, i // ROWS] = mix(keys[:, i // ROWS] + low + np.uint64(i // ROWS))
            ends = np.cumsum(np.where(sizes > 0, BANDS, 0))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), *map(pa.array, sets),
                 pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                          pa.array(keys.ravel().view(np.int64)))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def neighbours(nodes: DataFrame) -> DataFrame:
    """Links (src, dst) that connect all nodes sharing a band key; nodes: doc_id, bands.

    Each key links its documents to the smallest one, first within a task and
    then between tasks, so frequent keys are not gathered.
    """
    buckets = spans.bucket_count(nodes)
    links = pa.schema([("bucket", pa.int32()), ("records", pa.binary()), ("src", pa.int64()), ("dst", pa.int64())])

    def local(doc, key):
        leader = spans.smallest_of_group(key, doc)
        pairs = np.unique(np.stack([doc, leader])[:, doc != leader], axis=1)
        return pairs, leader == doc

    def send(batches):
        sender = spans.RecordSender(buckets)

        def sent(found):
            for b in found:
                none = pa.nulls(b.num_rows, pa.int64())
                yield pa.RecordBatch.from_arrays([*b.columns, none, none], schema=links)

        for batch in batches:
            bands = batch.column("bands")
            key = bands.flatten().to_numpy().view(np.uint64)
            doc = np.repeat(batch.column("doc_id").to_numpy(), bands.value_lengths().to_numpy())
            pairs, first = local(doc, key)
            if pairs.size:
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(pairs.shape[1], pa.int32()), pa.nulls(pairs.shape[1], pa.binary()),
                     pa.array(pairs[0]), pa.array(pairs[1])], schema=links)
            yield from sent(sender.add(pa.RecordBatch.from_arrays(
                [pa.array(doc[first]), pa.array(key[first])], ["doc", "key"])))
        yield from sent(sender.flush())

    path = new_run_dir(nodes.sparkSession, "band-keys")
    nodes.select("doc_id", "bands").mapInArrow(
        send, "bucket int, records binary, src long, dst long").write.parquet(path)
    keys = nodes.sparkSession.read.parquet(path)

    def meet(packed: pa.Table) -> pa.Table:
        records = spans.received(packed["records"].to_pylist())
        pairs, _ = local(records["doc"].to_numpy(), records["key"].to_numpy())
        return pa.table({"src": pairs[0], "dst": pairs[1]})

    met = keys.filter("bucket is not null").select("bucket", "records").groupBy("bucket").applyInArrow(
        meet, "src long, dst long")
    return keys.filter("bucket is null").select("src", "dst").unionByName(met)


class SignatureTree:
    """Token bitmaps and set sizes of documents, combined upwards ``_FANOUT`` nodes at a time."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        bits = min(_MAX_BITS, max(256, 1 << int(2 * sizes.max()).bit_length()))
        maps = np.zeros((len(sets), bits // 8), np.uint8)
        for row, s in zip(maps, sets, strict=True):
            mask = np.zeros(bits, bool)
            mask[(s % np.uint64(bits)).astype(np.int64)] = True
            row[:] = np.packbits(mask)
        maps = maps.view(np.uint64)
        # Shingles of a set that share a bit with others: so many more may be common than bits show.
        hidden = sizes - np.bitwise_count(maps).sum(1, dtype=np.int64)
        self.levels = [(maps, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, hidden = self.levels[-1]
            starts = np.arange(0, len(maps), _FANOUT)
            self.levels.append((np.bitwise_or.reduceat(maps, starts), np.minimum.reduceat(low, starts),
                                np.maximum.reduceat(high, starts), np.maximum.reduceat(hidden, starts)))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether documents below nodes a and b could be similar enough."""
        maps, low, high, hidden = self.levels[level]
        fits = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
        step = max(1, (8 << 20) // maps[0].nbytes)
        which = np.flatnonzero(fits)
        for i in range(0, len(which), step):
            k = which[i:i + step]
            common = np.bitwise_count(maps[a[k]] & maps[b[k]]).sum(1, dtype=np.int64)
            common += np.minimum(hidden[a[k]], hidden[b[k]])
            fits[k] = (100 + percent) * common >= percent * (low[a[k]] + low[b[k]])
        return fits


def link_sets(sets: list[np.ndarray], group: np.ndarray, percent: int = 75) -> np.ndarray:
    """For each set the index of one that stands for its component.

    Sets of equal ``group`` are known to be linked.
    """
    parent = np.unique(group, return_index=True, return_inverse=True)
    parent = parent[1][parent[2]]

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def compare(i, j):
        a, b = find(i), find(j)
        if a != b:
            common = len(sets[i]) + len(sets[j]) - len(np.union1d(sets[i], sets[j]))
            if (100 + percent) * common >= percent * (len(sets[i]) + len(sets[j])):
                parent[max(a, b)] = min(a, b)

    # Copies mostly share their smallest hashes.  Linking neighbours in that order first leaves
    # the tree only the pairs between different families.
    lowest = np.stack([[(s * salt).min() for salt in _SALTS[:4]] for s in sets])
    for k in (1, 2, 3, 0):
        order = np.lexsort(np.roll(lowest, k, 1).T)
        for i, j in zip(order[:-1], order[1:], strict=True):
            compare(i, j)
    sets = [sets[i] for i in order]
    position = np.empty(len(order), np.int64)
    position[order] = np.arange(len(order))
    parent = position[np.array([find(i) for i in range(len(order))])][order]
    parent = np.unique(parent, return_index=True, return_inverse=True)
    parent = parent[1][parent[2]]

    tree = SignatureTree(sets)
    # The one component below each node, or -1.
    only = [parent]
    for _ in tree.levels[1:]:
        starts = np.arange(0, len(only[-1]), _FANOUT)
        low, high = np.minimum.reduceat(only[-1], starts), np.maximum.reduceat(only[-1], starts)
        only.append(np.where(low == high, low, -1))

    def walk(level, a, b):
        """Compare what is below the node pairs; parts at a time, to bound memory."""
        for i in range(0, len(a), 1 << 14):
            x, y = a[i:i + (1 << 14)], b[i:i + (1 << 14)]
            open_ = (only[level][x] != only[level][y]) | (only[level][x] < 0)
            x, y = x[open_], y[open_]
            keep = tree.possible(level, x, y, percent)
            x, y = x[keep], y[keep]
            if not level:
                for p, q in zip(x, y, strict=True):
                    compare(p, q)
            elif len(x):
                x, y = (np.repeat(x * _FANOUT, _FANOUT ** 2) + np.tile(np.repeat(np.arange(_FANOUT), _FANOUT), len(x)),
                        np.repeat(y * _FANOUT, _FANOUT ** 2) + np.tile(np.arange(_FANOUT), len(y) * _FANOUT))
                n = len(only[level - 1])
                below = (x < y if level == 1 else x <= y) & (y < n)
                walk(level - 1, x[below], y[below])

    walk(len(tree.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))
    return order[[find(i) for i in range(len(sets))]][position]


def _links_in(groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (src, dst) of similar documents; groups: cluster, part, other, doc_id, text, known."""
    def link(rows: pa.Table) -> pa.Table:
        doc, known = rows["doc_id"].to_numpy(), rows["known"].to_numpy()
        sets = []
        for part in chunks(rows.select(["text"]).combine_chunks().to_batches(), "text"):
            shingles, begins = shingle_sets(part.column("text"), width)
            sets += [shingles[a:b].copy() for a, b in zip(begins[:-1], begins[1:], strict=True)]
        component = link_sets(sets, known, percent)
        first = doc[component]
        return pa.table({"src": doc[first != doc], "dst": first[first != doc]})

    return groups.groupBy("cluster", "part", "other").applyInArrow(link, "src long, dst long")


def near_duplicate_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH,
                              percent: int = 75, block: int = BLOCK) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id reachable by links).

    Null and empty texts have no shingles and no links; their component is their
    own id.  So is that of rows with a null id.  Rows that share an id share
    their links.
    """
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = new_run_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    rows = written(signatures(docs, doc_id, text, width), "signatures")
    sets = ["n_shingles", "set_a", "set_b"]
    filled = rows.filter("n_shingles > 0 and doc_id is not null")
    nodes = filled.groupBy(*sets).agg(F.min("doc_id").alias("node"))
    same = filled.select("doc_id", *sets).join(nodes, sets)
    copies = same.filter("doc_id != node").select(F.col("doc_id").alias("src"), F.col("node").alias("dst"))
    firsts = filled.join(same.filter("doc_id = node").select("doc_id", *sets).distinct(), ["doc_id", *sets])
    clusters = written(smallest_members(neighbours(firsts)), "neighbourhoods")
    clusters = clusters.unionByName(clusters.select(F.col("component").alias("v"), "component").distinct())
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
    clusters = clusters.join(sizes, "component").select(
        F.col("v").alias("doc_id"), F.col("component").alias("cluster"), "parts")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    # A row without words may share its id with one that has neighbours.
    texts = texts.filter(F.col("text").rlike(r"[^\x09-\x0D\x20]"))
    # Read several times below, so joined once.  The neighbourhoods grow with the corpus: no broadcast.
    members = written(texts.join(clusters.hint("merge"), "doc_id"), "neighbour-texts")

    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = members.filter("doc_id != cluster").withColumn("part", part).unionByName(
        members.filter("doc_id = cluster").withColumn("part", every))
    links = written(_links_in(placed.select("cluster", "part", F.lit(0).alias("other"), "doc_id", "text",
                                            F.monotonically_increasing_id().alias("known")), width, percent), "links")
    if clusters.filter("parts > 1").limit(1).count():
        links = written(links.unionByName(_links_across(members.filter("parts > 1"), links, width, percent, block)),
                        "all-links")
    found = smallest_members(links.unionByName(copies))
    return rows.select("doc_id", "n_shingles").join(found.withColumnRenamed("v", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _links_across(members: DataFrame, links: DataFrame, width: int, percent: int, block: int) -> DataFrame:
    """Links between the blocks of large neighbourhoods."""
    known = smallest_members(links).withColumnRenamed("v", "doc_id").withColumnRenamed("component", "known")
    members = members.join(known, "doc_id", "left").withColumn("known", F.coalesce("known", "doc_id"))
    apart = members.filter("known != cluster")
    others = apart.groupBy("cluster").agg(F.ceil(F.count("*") / block).cast("int").alias("others"))
    part, other = (F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int") for n in ("parts", "others"))

    def every(n):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    columns = ["cluster", "part", "other", "doc_id", "text", "known"]
    both = (members.join(others, "cluster").withColumn("part", part).withColumn("other", every("others"))
            .select(*columns).unionByName(
                apart.join(others, "cluster").withColumn("other", other).withColumn("part", every("parts"))
                .select(*columns)))
    return _links_in(both, width, percent)
