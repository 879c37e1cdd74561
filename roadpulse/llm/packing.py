"""Packing of tokenised documents into training sequences of one length.

Long documents are cut into full sequences.  What remains of each document is
packed by multiway differencing: pieces start as partial partitions of their
own, and the two partitions with the largest imbalance are merged again and
again, largest window to smallest, until all windows are nearly equal.  If one
exceeds the capacity, the pieces are packed again into one window more.

Each task packs the documents of its own input split, so nothing is shuffled
and the work grows with the input alone.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from array import array

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from roadpulse.llm.textarrays import chunks

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("tokens", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                    ("offset", pa.int64())])
WORDS_KEPT = 1_000_000


def spread_evenly(sizes: list[int], windows: int) -> list[list[int]]:
    """Indexes of the sizes in ``windows`` groups of nearly equal sums."""
    # A partial partition: (-imbalance, tie-breaker, sums ascending, groups in that order).
    heap = [(-size, i, [0] * (windows - 1) + [size], [[] for _ in range(windows - 1)] + [[i]])
            for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    tie = len(heap)
    while len(heap) > 1:
        _, _, sums_a, groups_a = heapq.heappop(heap)
        _, _, sums_b, groups_b = heapq.heappop(heap)
        merged = sorted(((a + b, ga + gb) for a, b, ga, gb in
                         zip(sums_a, reversed(sums_b), groups_a, reversed(groups_b), strict=True)),
                        key=lambda w: w[0])
        sums, groups = [w[0] for w in merged], [w[1] for w in merged]
        heapq.heappush(heap, (sums[0] - sums[-1], tie, sums, groups))
        tie += 1
    return heap[0][3] if heap else []


def pack_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Near-equal windows that hold at most ``capacity`` each; no size may exceed it."""
    windows = -(-sum(sizes) // capacity)
    while True:
        packed = spread_evenly(sizes, windows)
        if all(sum(sizes[i] for i in window) <= capacity for window in packed):
            return packed
        windows += 1


class WordTokenizer(dict):
    """Token ids of texts; encodes each distinct white-space-separated word once.

    Maps known words to their ids as little-endian unsigned 32-bit numbers.
    Only for byte-level tokenizers that lower-case texts, drop white space, and
    split letters from other characters.  Words of Latin letters with or
    without punctuation behind them go straight to the merge model; all others
    take the tokenizer's full path.
    """

    PLAIN = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u0148]+)([!-&(-/:-@\[-`{-~]*)")
    OTHER_SPACE = re.compile("[\x1c-\x1f]")  # white space to Python, not to tokenizers

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer, pre_tokenizers
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.merge = self.tokenizer.model.tokenize
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {code: level.pre_tokenize_str(chr(code))[0][0] for code in range(33, 0x180)}
        self.endings = {"": b""}

    def __missing__(self, word: str) -> bytes:
        if plain := self.PLAIN.fullmatch(word):
            letters, ending = plain.groups()
            if ending not in self.endings:
                self.endings[ending] = self._merged(ending)
            ids = self._merged(letters.lower()) + self.endings[ending]
        else:
            ids = self._encoded(word)
        self[word] = ids
        return ids

    def _merged(self, part: str) -> bytes:
        part = part if part.isascii() else part.translate(self.letters)
        return array("I", [t.id for t in self.merge(part)]).tobytes()

    def _encoded(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text; an empty one has none."""
        if self.OTHER_SPACE.search(text):
            return self._encoded(text)
        if len(self) > WORDS_KEPT:
            self.clear()
            self.endings = {"": b""}
        return b"".join([self[word] for word in text.split()])


@functools.cache
def tokenizer_of(path: str) -> WordTokenizer:
    """One tokenizer per worker process, so tasks share the words it knows."""
    return WordTokenizer(path)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
                   doc_id: str = "doc_id", text: str = "text", windows_at_once: int = 32) -> DataFrame:
    """Cut and pack all documents; one row per piece with its place in a sequence.

    Columns: doc_id, start (tokens of the document before the piece), length,
    tokens (little-endian unsigned 32-bit ids), doc_tokens, sequence_id, offset.  Every document ends with
    ``end_id``, so null and empty texts have one token.  Repeated rows are packed
    as often as they occur.  ``tokenizer_file`` must be readable on every worker.
    """
    columns = docs.select(docs[doc_id].cast("long").alias("doc_id"),
                          docs[text].cast("string").alias("text"))

    def run(batches):
        tokenizer = tokenizer_of(tokenizer_file)
        end = array("I", [end_id]).tobytes()
        sequence = TaskContext.get().partitionId() << 33
        rest, rest_tokens = [], 0  # pieces shorter than a sequence: doc, start, length, ids, doc_tokens

        def pack_rest():
            nonlocal sequence
            for window in pack_windows([piece[2] for piece in rest], capacity):
                offset = 0
                for i in window:
                    yield (*rest[i], sequence, offset)
                    offset += rest[i][2]
                sequence += 1

        def rows(placed):
            columns = zip(*placed, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)],
                                              schema=PIECES)

        for part in chunks(batches, "text"):
            placed = []
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(),
                                 strict=True):
                ids = tokenizer.encode(text or "") + end
                total = len(ids) // 4
                full = total // capacity * capacity
                for start in range(0, full, capacity):
                    placed.append((doc, start, capacity, ids[4 * start:4 * (start + capacity)], total, sequence, 0))
                    sequence += 1
                if full < total:
                    rest.append((doc, full, total - full, ids[4 * full:], total))
                    rest_tokens += total - full
                # Close the batch where its last window is rather full, so little is padded.
                windows, last = divmod(rest_tokens, capacity)
                if windows >= windows_at_once and (
                        2 * last > capacity > 1.1 * last or windows > 2 * windows_at_once):
                    placed += pack_rest()
                    rest, rest_tokens = [], 0
            if placed:
                yield rows(placed)
        if rest:
            yield rows(list(pack_rest()))

    return columns.mapInArrow(run, from_arrow_schema(PIECES))


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
