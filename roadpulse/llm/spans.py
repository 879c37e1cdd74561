"""Exchange of positions in texts between documents.

Looking for repeated passages, tasks send one record for each few positions of
the corpus.  Records travel as Arrow batches, one per task and bucket, which
keeps shuffles small; ``RecordSender`` collects a task's records for that.
Documents are named by ``_doc``, their id (null ids count as the smallest), and
``_copy``, a hash that tells rows of equal id but different text apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.textarrays import mix

RANGES = "_doc long, _copy long, start int, stop int"
_COMPRESSED = pa.ipc.IpcWriteOptions(compression="zstd")


def identified(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The columns doc_id, text, _doc and _copy."""
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).withColumns({
                           "_doc": F.coalesce("doc_id", F.lit(-2 ** 63)), "_copy": F.xxhash64("text")})


def bucket_count(docs: DataFrame) -> int:
    """As many buckets as the session shuffles into, so their size is set where that of partitions is."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class RecordSender:
    """Collects records with a ``key`` and sends them by bucket of the key."""

    SCHEMA = "bucket int, records binary"

    def __init__(self, buckets: int, at_once: int = 1_000_000):
        self.buckets, self.at_once = buckets, at_once
        self.waiting, self.count = [], 0

    def add(self, records: pa.RecordBatch):
        """Batches to send now, if enough records have come together."""
        if records.num_rows:
            self.waiting.append(records)
            self.count += records.num_rows
        if self.count >= self.at_once:
            yield from self.flush()

    def flush(self):
        if not self.waiting:
            return
        table = pa.Table.from_batches(self.waiting).combine_chunks()
        self.waiting, self.count = [], 0
        bucket = (mix(table["key"].to_numpy()) % np.uint64(self.buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        table, bucket = table.take(pa.array(order)), bucket[order]
        starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
        packed = []
        for start, stop in zip(starts, [*starts[1:], len(bucket)], strict=True):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=_COMPRESSED) as writer:
                writer.write_table(table.slice(start, stop - start))
            packed.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(bucket[starts]), pa.array(packed, pa.binary())],
                                         ["bucket", "records"])


def received(packed) -> pa.Table:
    """All records of the packed batches as one table."""
    return pa.concat_tables([pa.ipc.open_stream(p).read_all() for p in packed]).combine_chunks()


def group_sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each group starts in it."""
    order = np.argsort(keys)
    keys = keys[order]
    return order, np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)])


def smallest_of_group(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each element the smallest value among those of equal key."""
    if not len(keys):
        return values
    order, starts = group_sorted(keys)
    smallest = np.minimum.reduceat(values[order], starts)
    result = np.empty_like(values)
    result[order] = np.repeat(smallest, np.diff(np.append(starts, len(keys))))
    return result


def runs_of(mask: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of True; a run also ends before each index in ``breaks``."""
    before = np.concatenate(([False], mask[:-1]))
    before[breaks] = False
    first = np.flatnonzero(mask & ~before)
    after = np.concatenate((mask[1:], [False]))
    after[breaks[breaks > 0] - 1] = False
    return first, np.flatnonzero(mask & ~after)


def with_ranges(docs: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """Join identified documents with all their ranges, as arrays ``starts`` and ``stops``."""
    listed = ranges.groupBy("_doc", "_copy").agg(F.collect_list(F.struct("start", "stop")).alias("r")).select(
        "_doc", "_copy", F.col("r.start").alias("starts"), F.col("r.stop").alias("stops"))
    return docs.join(listed, ["_doc", "_copy"], how).select(
        "doc_id", "text", "_doc", "_copy", "starts", "stops")


def flat_ranges(part: pa.RecordBatch, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges of all rows of a chunk, shifted to where each row begins in it."""
    starts, stops = part.column("starts"), part.column("stops")
    counts = np.array(starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), np.int64)
    shift = np.repeat(offsets[:-1], counts)
    return starts.flatten().to_numpy() + shift, stops.flatten().to_numpy() + shift
