"""Removal of byte strings that earlier documents hold, by sorting suffixes in blocks.

Suffixes are sorted one bucket at a time, and ranks of a sample of positions,
worked out beforehand, settle long ties.  The sample is a cover: whatever two
places hold equal strings of ``span`` bytes, both have a sampled position at the
same distance.  It is chosen by content (the position with the smallest hash in
each window), which takes a third of the positions of a fixed difference cover.

First, the stretches of text around sampled positions are ranked: documents
whose whole stretch stands in an earlier one are settled without looking at
single suffixes.  Only where stretches begin alike and then differ, at the ends
of repeated strings, are the suffixes themselves sent to the bucket of their
sampled position and sorted there.  Around a sample that very many stretches
share, only equal strings need to meet: these are sent one by one, by their own
hash, and once per document at most from each chunk of texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import spans
from roadpulse.llm.textarrays import byte_hash, chunks, covered, ranges, sliding_min, text_bytes
from roadpulse.session import new_run_dir

SPAN, SEED = 50, 18
MANY = 1000  # tied stretches of one sample from which their strings are sent one by one
TIES = spans.RANGES + ", key long, many boolean"


def _stretches(part: pa.RecordBatch, span: int, seed: int) -> pa.RecordBatch:
    """Runs of windows with one sampled position: place, key of the sample, hash of the stretch."""
    data, offsets = text_bytes(part.column("text"))
    if len(data) < span:
        data = np.concatenate((data, np.zeros(span - len(data), np.uint8)))
    hashes = byte_hash(data)
    keys = sliding_min(hashes.windows(seed), span - seed + 1)
    valid = np.zeros(len(keys) + 1, np.int8)
    lengths = np.diff(offsets)
    whole = lengths >= span
    np.add.at(valid, offsets[:-1][whole], 1)
    np.add.at(valid, (offsets[1:] - span + 1)[whole], -1)
    inside = np.cumsum(valid[:-1]) > 0
    first, last = spans.runs_of(inside, np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))))
    row = np.searchsorted(offsets, first, "right") - 1
    doc, copy = (part.column(c).to_numpy()[row] for c in ("_doc", "_copy"))
    stretch = hashes.of(first, last + span)
    settled = spans.smallest_of_group(stretch ^ keys[first], doc) < doc
    return pa.RecordBatch.from_arrays([
        pa.array(doc), pa.array(copy), pa.array((first - offsets[row]).astype(np.int32)),
        pa.array((last + 1 - first).astype(np.int32)), pa.array(keys[first]),
        pa.array(np.where(settled, np.uint64(0), np.maximum(stretch, np.uint64(1)))),
    ], ["_doc", "_copy", "start", "count", "key", "stretch"])


def _rank_stretches(records: pa.Table, span: int, many: int) -> pa.Table:
    """Ranges that earlier documents hold entirely (null key), and those whose suffixes must be sorted."""
    doc, copy, start, count, key, stretch = (
        records[c].to_numpy() for c in ("_doc", "_copy", "start", "count", "key", "stretch"))
    settled = stretch == 0
    full = key ^ (stretch * np.uint64(0x9E3779B97F4A7C15))
    open_ = np.flatnonzero(~settled)
    settled[open_] = spans.smallest_of_group(full[open_], doc[open_]) < doc[open_]
    open_ = np.flatnonzero(~settled)
    # Stretches left over tie if their sample also stands in another document.
    smallest = spans.smallest_of_group(key[open_], doc[open_])
    largest = -1 - spans.smallest_of_group(key[open_], -1 - doc[open_])
    tied = open_[smallest != largest]
    order, groups = spans.group_sorted(key[tied])
    sizes = np.diff(np.append(groups, len(tied)))
    frequent = np.zeros(len(tied), bool)
    frequent[order] = np.repeat(sizes > many, sizes)
    source = np.concatenate((np.flatnonzero(settled), tied))
    return pa.table({
        "_doc": doc[source], "_copy": copy[source], "start": start[source],
        "stop": start[source] + count[source] + np.int32(span - 1),
        "key": pa.array(key[source].view(np.int64), mask=np.arange(len(source)) < settled.sum()),
        "many": np.concatenate((np.zeros(settled.sum(), bool), frequent))})


def _suffixes(part: pa.RecordBatch, span: int) -> list[pa.RecordBatch]:
    """Tied stretches with their bytes; those of frequent samples as single strings of ``span`` bytes.

    Ranges that a smaller document in this chunk holds need no comparison elsewhere and have no bytes.
    """
    data, offsets = text_bytes(part.column("text"))
    starts, stops = spans.flat_ranges(part, offsets)
    keys = part.column("keys").flatten().to_numpy().view(np.uint64)
    many = part.column("many").flatten().to_numpy(zero_copy_only=False)
    docs, copies = (part.column(c).to_numpy() for c in ("_doc", "_copy"))

    def records(starts, stops, keys, lengths, texts):
        row = np.searchsorted(offsets, starts, "right") - 1
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(0, np.cumsum(lengths))), pa.py_buffer(texts)])
        return pa.RecordBatch.from_arrays([
            pa.array(docs[row]), pa.array(copies[row]), pa.array((starts - offsets[row]).astype(np.int32)),
            pa.array((stops - offsets[row]).astype(np.int32)), pa.array(keys), texts.cast(pa.binary())],
            ["_doc", "_copy", "start", "stop", "key", "bytes"])

    lengths = (stops - starts)[~many]
    found = [records(starts[~many], stops[~many], keys[~many], lengths, data[ranges(starts[~many], lengths)])]
    if many.any():
        at = np.sort(ranges(starts[many], (stops - starts)[many] - span + 1))
        strings = byte_hash(data).windows(span)[at]
        doc = docs[np.searchsorted(offsets, at, "right") - 1]
        held = spans.smallest_of_group(strings, doc) < doc
        first, last = spans.runs_of(held, np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1] + 1))))
        # Held ranges meet nothing, so any key that spreads them will do.
        found.append(records(at[first], at[last] + span, doc[first].view(np.uint64) + at[first].astype(np.uint64),
                             np.zeros(len(first), np.int64), np.zeros(0, np.uint8)))
        at, strings = at[~held], strings[~held]
        found.append(records(at, at + span, strings, np.full(len(at), span),
                             np.lib.stride_tricks.sliding_window_view(data, span)[at]))
    return found


def _sort_suffixes(records: pa.Table, span: int) -> pa.Table:
    """Ranges covered by strings that a smaller document in the bucket holds, by sorting all suffixes."""
    settled = pc.equal(pc.binary_length(records["bytes"]), 0)
    known = records.filter(settled).select(["_doc", "_copy", "start", "stop"])
    records = records.filter(pc.invert(settled))
    if not records.num_rows:
        return known
    doc, copy, start = (records[c].to_numpy() for c in ("_doc", "_copy", "start"))
    texts = records["bytes"].combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    counts = np.diff(offsets) - span + 1
    at = ranges(offsets[:-1], counts)
    owner = np.repeat(np.arange(len(texts)), counts)
    # The first ``span`` bytes as big-endian words, the last one overlapping; equal neighbours in
    # their order hold the same string.
    begins = [*range(0, span - 8, 8), span - 8]
    words = [np.lib.stride_tricks.sliding_window_view(data, 8)[at + b].view(">u8")[:, 0] for b in begins]
    order = np.lexsort(words[::-1])
    new = np.zeros(len(at), bool)
    new[:1] = True
    for word in words:
        word = word[order]
        new[1:] |= word[1:] != word[:-1]
    groups = np.flatnonzero(new)
    smallest = np.minimum.reduceat(doc[owner[order]], groups)
    held = np.empty(len(at), bool)
    held[order] = np.repeat(smallest, np.diff(np.append(groups, len(at)))) < doc[owner[order]]
    breaks = np.cumsum(counts) - counts
    first, last = spans.runs_of(held, breaks)
    own = owner[first]
    return pa.concat_tables([known, pa.table({
        "_doc": doc[own], "_copy": copy[own], "start": (start[own] + first - breaks[own]).astype(np.int32),
        "stop": (start[own] + last - breaks[own] + span).astype(np.int32)})])


def remove_repeated_substrings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                               span: int = SPAN, seed: int = SEED, many: int = MANY) -> DataFrame:
    """Each document's UTF-8 bytes less all strings of ``span`` bytes that a document of smaller id holds.

    Columns: doc_id, kept (binary, since a cut may split a character), n_bytes,
    n_removed, n_spans (removed runs).  Null and empty texts have no bytes.  Rows
    of equal id never remove bytes from each other.
    """
    spark = docs.sparkSession
    docs = spans.identified(docs, doc_id, text)
    buckets = spans.bucket_count(docs)

    def send_stretches(batches):
        sender = spans.RecordSender(buckets)
        for part in chunks(batches, "text"):
            yield from sender.add(_stretches(part, span, seed))
        yield from sender.flush()

    path = new_run_dir(spark, "substring-ties")
    (docs.select("text", "_doc", "_copy").mapInArrow(send_stretches, spans.RecordSender.SCHEMA)
     .groupBy("bucket").applyInArrow(
         lambda packed: _rank_stretches(spans.received(packed["records"].to_pylist()), span, many), TIES)
     .write.parquet(path))
    ties = spark.read.schema(TIES).parquet(path)

    def send_suffixes(batches):
        sender = spans.RecordSender(buckets)
        for part in chunks(batches, "text"):
            for records in _suffixes(part, span):
                yield from sender.add(records)
        yield from sender.flush()

    open_ = ties.filter("key is not null").groupBy("_doc", "_copy").agg(
        F.collect_list(F.struct("start", "stop", "key", "many")).alias("r"))
    open_ = docs.join(open_, ["_doc", "_copy"]).select(
        "doc_id", "text", "_doc", "_copy", F.col("r.start").alias("starts"), F.col("r.stop").alias("stops"),
        F.col("r.key").alias("keys"), F.col("r.many").alias("many"))
    sorted_ = open_.mapInArrow(send_suffixes, spans.RecordSender.SCHEMA).groupBy("bucket").applyInArrow(
        lambda packed: _sort_suffixes(spans.received(packed["records"].to_pylist()), span), spans.RANGES)
    repeated = ties.filter("key is null").drop("key", "many").unionByName(sorted_)

    def cut(batches):
        for part in chunks(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            removed = covered(*spans.flat_ranges(part, offsets), len(data))
            lost = np.concatenate(([0], np.cumsum(removed)))[offsets]
            first, _ = spans.runs_of(removed, offsets[:-1][offsets[:-1] < len(data)]) if len(data) else ([], [])
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), part.num_rows, [
                None, pa.py_buffer(offsets - lost), pa.py_buffer(data[~removed])]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), kept, pa.array(np.diff(offsets)), pa.array(np.diff(lost)),
                 pa.array(np.diff(np.searchsorted(first, offsets)))],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return spans.with_ranges(docs, repeated, "left").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
