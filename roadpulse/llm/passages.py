"""Removal of passages that stand earlier in the corpus, by De Bruijn compaction.

Every window of ``span`` words is an edge of a De Bruijn graph of the corpus.
Neighbouring edges mostly share their minimizer (the smallest hash of the
shorter word runs in them), so a document's path through the graph is cut into
stretches of equal minimizer.  Equal edges have equal minimizers: a stretch is
shuffled by it as one record and meets all its repeats in one bucket.  There,
edges that an earlier document or place holds are found by their full 64-bit
hashes and compacted to repeated paths without branches.  Joined by document, the paths of all buckets
grow together to the repeated passages, given by source coordinates.

A task first drops stretches that repeat within its own input, so even a
passage that a third of all documents share reaches its bucket about once per
task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadpulse.llm import spans
from roadpulse.llm.textarrays import (RangeHash, chunks, covered, sliding_min, text_bytes, to_texts,
                                      word_hashes, word_spans)

SPAN, SEED = 20, 8


def _stretches(part: pa.RecordBatch, span: int, seed: int) -> pa.RecordBatch:
    """Stretches of a chunk's windows: document, first word, minimizer and hashes of the windows."""
    data, offsets = text_bytes(part.column("text"))
    starts, ends, of_row = word_spans(data, offsets)
    words = RangeHash(word_hashes(data, starts, ends))
    edges = words.windows(span)
    keys = sliding_min(words.windows(seed), span - seed + 1) if len(edges) else edges
    row = np.repeat(np.arange(len(of_row) - 1), np.diff(of_row))[:len(edges)]
    inside = np.flatnonzero(np.arange(span, len(edges) + span) <= of_row[row + 1])
    keys = keys[inside]
    first = np.ones(len(inside), bool)
    first[1:] = (inside[1:] != inside[:-1] + 1) | (keys[1:] != keys[:-1])
    first = np.flatnonzero(first)
    at, row = inside[first], row[inside[first]]
    counts = np.diff(np.append(first, len(inside)))
    doc, copy = (part.column(c).to_numpy()[row] for c in ("_doc", "_copy"))
    place = (at - of_row[row]).astype(np.int32)
    # Stretches repeated in this chunk: all but the earliest need no comparison elsewhere.
    whole = RangeHash(edges).of(at, at + counts) ^ keys[first]
    order = np.empty(len(at), np.int64)
    order[np.lexsort((place, copy, doc))] = np.arange(len(at))
    earliest = spans.smallest_of_group(whole, order)
    by_order = np.argsort(order)
    head = by_order[earliest]
    repeated = (head != np.arange(len(at))) & ~((doc[head] == doc) & (copy[head] == copy) & (place[head] == place))
    sent = np.where(repeated, 0, counts)
    kept = np.repeat(~repeated, counts)
    return pa.RecordBatch.from_arrays([
        pa.array(doc), pa.array(copy), pa.array(place), pa.array(counts.astype(np.int32)),
        pa.array(keys[first]),
        pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sent)), pa.int32()),
                                 pa.array(edges[inside][kept])),
    ], ["_doc", "_copy", "start", "count", "key", "edges"])


def _repeated_paths(records: pa.Table, span: int) -> pa.RecordBatch:
    """Word ranges whose windows all stand earlier, among one bucket's stretches."""
    doc, copy, start, count, key = (records[c].to_numpy() for c in ("_doc", "_copy", "start", "count", "key"))
    edges = records["edges"].combine_chunks()
    sent = edges.value_lengths().to_numpy().astype(np.int64)
    edges = edges.flatten().to_numpy()
    # Rank of each stretch's document, so that document and place fit one number.
    order = np.lexsort((copy, doc))
    new = np.zeros(len(doc), np.int64)
    new[1:] = (doc[order][1:] != doc[order][:-1]) | (copy[order][1:] != copy[order][:-1])
    rank = np.empty(len(doc), np.int64)
    rank[order] = np.cumsum(new)
    begins = np.cumsum(sent) - sent
    place = np.repeat((rank << 32) + start - begins, sent) + np.arange(len(edges))
    full = np.repeat(key, sent) ^ (edges * np.uint64(0x9E3779B97F4A7C15))
    repeated = spans.smallest_of_group(full, place) != place
    first, last = spans.runs_of(repeated, begins[sent > 0]) if len(edges) else (np.zeros(0, int),) * 2
    owner = np.searchsorted(begins, first, "right") - 1
    local = np.flatnonzero(sent == 0)
    source = np.concatenate((owner, local))
    starts = np.concatenate((start[owner] + first - begins[owner], start[local]))
    stops = np.concatenate((start[owner] + last - begins[owner], start[local] + count[local] - 1)) + span
    return pa.RecordBatch.from_arrays([pa.array(doc[source]), pa.array(copy[source]),
                                       pa.array(starts, pa.int32()), pa.array(stops, pa.int32())],
                                      ["_doc", "_copy", "start", "stop"])


def repeated_ranges(docs: DataFrame, span: int = SPAN, seed: int = SEED) -> DataFrame:
    """Word ranges of identified documents that are covered by windows standing earlier."""
    buckets = spans.bucket_count(docs)

    def send(batches):
        sender = spans.RecordSender(buckets)
        for part in chunks(batches, "text"):
            yield from sender.add(_stretches(part, span, seed))
        yield from sender.flush()

    def compact(packed: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_repeated_paths(spans.received(packed["records"].to_pylist()), span)])

    return (docs.select("text", "_doc", "_copy").mapInArrow(send, spans.RecordSender.SCHEMA)
            .groupBy("bucket").applyInArrow(compact, spans.RANGES))


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             span: int = SPAN) -> DataFrame:
    """Each document's words less those in a window of ``span`` words that also starts earlier.

    Earlier is in a document of smaller id, or before in the same one.  Columns:
    doc_id, text (kept words joined by single spaces), n_words, n_removed.  Null
    and empty texts have no words.  Rows that repeat another row entirely get the
    same result as that row; of rows that share only the id, one counts as earlier.
    """
    docs = spans.identified(docs, doc_id, text)
    joined = spans.with_ranges(docs, repeated_ranges(docs, span), "left")

    def cut(batches):
        for part in chunks(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            starts, ends, of_row = word_spans(data, offsets)
            removed = covered(*spans.flat_ranges(part, of_row), len(starts))
            total = np.concatenate(([0], np.cumsum(removed)))[of_row]
            row = np.repeat(np.arange(part.num_rows), np.diff(of_row))[~removed]
            starts, ends = starts[~removed], ends[~removed]
            # Keep each word and, unless it is its document's last one, a space behind it.
            last = np.ones(len(row), bool)
            last[:-1] = row[1:] != row[:-1]
            data = np.append(data, np.uint8(32))
            data[ends[~last]] = 32
            keep = covered(starts, ends + ~last, len(data))
            kept_before = np.concatenate(([0], np.cumsum(keep)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), to_texts(data[keep], kept_before[offsets]),
                 pa.array(np.diff(of_row)), pa.array(np.diff(total))], ["doc_id", "text", "n_words", "n_removed"])

    return joined.mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
