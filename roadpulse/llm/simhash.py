"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; alike texts differ in few of them.  Documents of equal
fingerprint count as one from there on, so large groups of copies cost nothing.
The different fingerprints are partitioned by their Hamming distance to vantage
points.  A pair that may link differs by at most ``bits`` in its distance to any
point (triangle inequality), so only fingerprints that close to a border are
also sent across it, as guests.  Each shard compares its own fingerprints with
each other and with its guests, and reports a spanning tree of the links it
finds, not all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tasks import add_columns
from roadpulse.llm.textarrays import ranges, text_bytes, word_spans
from roadpulse.operators.components import smallest_members
from roadpulse.session import work_root

WIDTH = 3
SEED = 42
BITS = 2
# The tree is built from at most SAMPLE fingerprints, and from a sixteenth of them.
SAMPLE = 1 << 16
SHARD_SIZE = 4096
_AT_ONCE = 1 << 18
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


# ---------------------------------------------------------------- fingerprints

def fingerprints(texts: pa.Array, width: int = WIDTH) -> np.ndarray:
    """A fingerprint per text: each bit is set if over half of the shingle hashes have it.

    Words are lower-cased in A-Z.  A text with fewer words than a shingle has one,
    all its words; one without words has the fingerprint zero, and so has null.
    """
    data, offsets = text_bytes(texts)
    starts, ends, of_row = word_spans(data, offsets)
    # The words of all texts, each followed by one space.
    stops = np.cumsum(ends - starts + 1)
    begins = stops - (ends - starts + 1)
    joined = np.append(_LOWER[data], np.uint8(32))[ranges(starts, ends - starts + 1)]
    joined[stops - 1] = 32
    joined = joined.tobytes()
    words = np.diff(of_row)
    counts = np.where(words >= width, words - width + 1, np.minimum(words, 1))
    row = np.repeat(np.arange(len(words)), counts)
    first = ranges(of_row[:-1], counts)
    last = np.minimum(first + width, of_row[1:][row]) - 1
    ones = np.zeros((len(words), 64), np.int64)
    for at in range(0, len(row), _AT_ONCE):
        part = slice(at, at + _AT_ONCE)
        digests = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in zip(
            begins[first[part]].tolist(), (stops[last[part]] - 1).tolist(), strict=True)])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        new = np.flatnonzero(np.diff(row[part], prepend=-1))
        ones[row[part][new]] += np.add.reduceat(bits, new, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > counts[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


# ---------------------------------------------------------------- the tree of shards

def build_tree(sample: np.ndarray, most: int, seed: int = 7):
    """Nested (vantage point, radius, inner, outer), with shard numbers as leaves.

    Each leaf holds at most ``most`` fingerprints of the sample, unless they are all equal.
    """
    rng, shards = np.random.default_rng(seed), iter(range(len(sample) + 1))

    def grow(prints):
        if len(prints) > most:
            vantage = rng.choice(prints)
            far = np.bitwise_count(prints ^ vantage)
            radius = int(np.median(far))
            if radius == far.max():
                radius -= 1
            if radius >= 0:
                return vantage, radius, grow(prints[far <= radius]), grow(prints[far > radius])
        return next(shards)

    return grow(sample)


def to_shards(tree, prints: np.ndarray, home: np.ndarray, bits: int = BITS):
    """(shard, fingerprints, home) for each shard that some of the fingerprints belong to or visit."""
    if not len(prints):
        return
    if not isinstance(tree, tuple):
        yield tree, prints, home
        return
    vantage, radius, inner, outer = tree
    far = np.bitwise_count(prints ^ vantage).astype(np.int64)
    inside = far <= radius
    # Pairs across the border meet outside, where the inner one is a guest.
    enters = inside | (~home & (far <= radius + bits))
    leaves = ~inside | (far > radius - bits)
    yield from to_shards(inner, prints[enters], home[enters], bits)
    yield from to_shards(outer, prints[leaves], home[leaves] & ~inside[leaves], bits)


def linked_roots(homes: np.ndarray, guests: np.ndarray, bits: int = BITS) -> np.ndarray:
    """For each home, then each guest, the index of the first one in its group of links."""
    points = np.concatenate([homes, guests])
    root = np.arange(len(points))
    step = max(1, (1 << 22) // max(1, len(points)))
    for at in range(0, len(homes), step):
        a, b = np.nonzero(np.bitwise_count(homes[at:at + step, None] ^ points) <= bits)
        a += at
        while len(a):
            left, right = root[a], root[b]
            apart = left != right
            a, b, left, right = a[apart], b[apart], left[apart], right[apart]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
    return root


def fingerprint_links(prints: DataFrame, bits: int = BITS, sample: int = SAMPLE,
                      shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links (src, dst) that connect all fingerprints within ``bits`` of each other.

    ``prints`` is a written table of different ``fingerprint`` values.  A larger
    ``sample`` allows more shards.
    """
    count = prints.count()
    share = min(1 / 16, sample / max(1, count))
    known = prints.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < int(share * (1 << 20)))
    known = np.sort(known.limit(2 * sample).toArrow()["fingerprint"].to_numpy()).view(np.uint64)
    tree = build_tree(known, max(8, int(shard_size * share)))

    def deal(batches):
        for batch in batches:
            own = batch.column("fingerprint").to_numpy().view(np.uint64)
            for shard, members, home in to_shards(tree, own, np.ones(len(own), bool), bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(members), shard, np.int32)), pa.array(members.view(np.int64)),
                     pa.array(home)], ["shard", "fingerprint", "home"])

    def link(members: pa.Table) -> pa.Table:
        own, home = members["fingerprint"].to_numpy(), members["home"].to_numpy()
        own = np.concatenate([own[home], own[~home]])
        root = linked_roots(own[:home.sum()].view(np.uint64), own[home.sum():].view(np.uint64), bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"src": own[linked], "dst": own[root[linked]]})

    return (prints.select("fingerprint").mapInArrow(deal, "shard int, fingerprint long, home boolean")
            .groupBy("shard").applyInArrow(link, "src long, dst long"))


# ---------------------------------------------------------------- documents

def group_by_fingerprint(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH,
                         bits: int = BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    component_id is the smallest doc_id that links lead to; two fingerprints link
    if at most ``bits`` bits differ.  Texts without words share the fingerprint
    zero and link like any others.  Rows without an id have a group too, and null
    only if no row of it has an id.  Other columns are left out.
    """
    work_root(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    rows = add_columns(rows, "text", "fingerprint long", lambda part: [
        pa.array(fingerprints(part.column("text"), width).view(np.int64))]).select("doc_id", "fingerprint").checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    members = smallest_members(fingerprint_links(prints, bits)).select(F.col("v").alias("fingerprint"), "component")
    groups = prints.join(members, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    lowest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    found = groups.join(lowest, "component").select("fingerprint", "component_id")
    return rows.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
