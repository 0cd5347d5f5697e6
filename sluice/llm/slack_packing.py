"""Packing by minimum bin slack: token sequences of a fixed length with next to no padding.

The last, short part of every document goes to a pool. For each window, dynamic programming over a bitset finds
which totals the pool's lengths can reach, and tracing back how many parts of each length make up the total closest to
the window's length. If the pool can't fill a window to the last token, one more part is cut to do so.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sluice.llm.tokens import batch, encoded

WINDOW, POOL = 2048, 2048
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_COLUMNS = pa.schema([(c, pa.binary() if c == "ids" else pa.int64()) for c in ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")])
#: doc_id, start in the document, ids, the document's tokens
Part = tuple[int | None, int, bytes, int]


def closest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many parts of each length to take so that their total comes closest to `room` and not above.

    `counts` has the parts there are by length. Bit t of `reached` is 1 if some choice totals t. The search
    ends with the first choice that fills the room exactly.
    """
    reached, full, layers = 1, (1 << (room + 1)) - 1, []
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        layers.append((length, reached))
        for _ in range(min(counts[length], room // length)):
            reached |= reached << length & full
        if reached >> room:
            break
    total, taken = reached.bit_length() - 1, {}
    for length, before in reversed(layers):
        while not before >> total & 1:
            taken[length] = taken.get(length, 0) + 1
            total -= length
    return taken


class Pool:
    """Parts waiting to be packed, by their length in tokens."""

    def __init__(self) -> None:
        self.parts: dict[int, list[Part]] = defaultdict(list)
        self.tokens = self.size = 0

    def add(self, part: Part) -> None:
        length = len(part[2]) // 4
        self.parts[length].append(part)
        self.tokens, self.size = self.tokens + length, self.size + 1

    def take(self, length: int) -> Part:
        part = self.parts[length].pop()
        if not self.parts[length]:
            del self.parts[length]
        self.tokens, self.size = self.tokens - length, self.size - 1
        return part

    def fill(self, room: int) -> list[Part]:
        """Parts that total `room` tokens exactly; there must be as many tokens in the pool."""
        chosen = []
        for length, n in closest({k: len(v) for k, v in self.parts.items()}, room).items():
            chosen += [self.take(length) for _ in range(n)]
            room -= n * length
        if room:  # whatever is left is longer than the room
            doc_id, start, ids, tokens = self.take(min(self.parts))
            chosen.append((doc_id, start, ids[:4 * room], tokens))
            self.add((doc_id, start + room, ids[4 * room:], tokens))
        return chosen


def sequences(documents: Iterator[tuple[int | None, bytes]], window: int = WINDOW, pool_size: int = POOL) -> Iterator[list[Part]]:
    """Deals documents (id, token ids) out to sequences of `window` tokens, cutting where that saves padding.

    Every token is in one part. The last tokens, fewer than a window, go to sequences whose lengths are
    powers of two, so that they need no padding either.
    """
    pool = Pool()
    for doc_id, ids in documents:
        tokens = len(ids) // 4
        whole = tokens - tokens % window
        for start in range(0, whole, window):
            yield [(doc_id, start, ids[4 * start:4 * (start + window)], tokens)]
        if whole < tokens:
            pool.add((doc_id, whole, ids[4 * whole:], tokens))
        while pool.size > pool_size and pool.tokens >= window:
            yield pool.fill(window)
    while pool.tokens:
        yield pool.fill(min(window, 1 << (pool.tokens.bit_length() - 1)))


def pack(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """One row for each part of a document in a sequence: SCHEMA.

    `ids` are little-endian unsigned 32-bit numbers. `start` counts the document's tokens before the part, `offset`
    those of the sequence. A document's tokens end with an end id, so null and empty texts have one token.
    Each task packs what it reads, in one pass, and holds no more than its pool; nothing is shuffled. sequence_id
    is unique but has gaps between tasks. `window` must be a power of two.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, rows = TaskContext.get().partitionId() << 36, []
        for n, parts in enumerate(sequences(encoded(batches, vocabulary), window)):
            offset = 0
            for doc_id, start, ids, tokens in parts:
                rows.append((doc_id, start, len(ids) // 4, ids, tokens, first + n, offset))
                offset += len(ids) // 4
            if len(rows) >= 4096:
                yield batch(rows, _COLUMNS)
                rows = []
        yield batch(rows, _COLUMNS)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
