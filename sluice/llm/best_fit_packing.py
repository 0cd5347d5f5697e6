"""Token-id matrices: whole documents packed best fit decreasing, with what attention needs to keep them apart.

Documents longer than a row are split into rows and a rest. Longest first, each part goes to the row with the
least room that still fits it; a segment tree over room finds that row in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sluice.llm.tokens import batch, encoded

WIDTH, BLOCK, PAD = 2048, 8192, 0
SCHEMA = ("sequence_id long, input_ids binary, position_ids binary, cu_seqlens array<int>, "
          "doc_ids array<long>, starts array<long>")
_COLUMNS = pa.schema([("sequence_id", pa.int64()), ("input_ids", pa.binary()), ("position_ids", pa.binary()),
                      ("cu_seqlens", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64()))])
#: doc_id, start in the document, ids
Part = tuple[int | None, int, bytes]


class Rooms:
    """Rows by the room left in them: a segment tree whose nodes know the most room below them."""

    def __init__(self, width: int) -> None:
        self.leaves = 1 << width.bit_length()
        self.most = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def add(self, room: int, row: int) -> None:
        self.rows.setdefault(room, []).append(row)
        if len(self.rows[room]) == 1:
            self._set(room, room)

    def best(self, length: int) -> tuple[int, int] | None:
        """Takes out the row with the least room of at least `length`: its room and number."""
        node = self.leaves + length
        if self.most[node] < length:  # up to the first right neighbour that has a row, then down to its leftmost
            while node > 1 and (node & 1 or not self.most[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.most[2 * node] else 2 * node + 1
        room = node - self.leaves
        row = self.rows[room].pop()
        if not self.rows[room]:
            self._set(room, 0)
        return room, row

    def _set(self, room: int, value: int) -> None:
        node = self.leaves + room
        self.most[node] = value
        while node > 1:
            node >>= 1
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])


def best_fit(parts: list[Part], width: int) -> list[list[Part]]:
    """Rows of parts, none longer than `width` tokens in all. The order among equally long parts is kept."""
    rooms, rows = Rooms(width), []
    for part in sorted(parts, key=lambda p: -len(p[2])):
        length = len(part[2]) // 4
        room, row = rooms.best(length) or (width, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(part)
        if room > length:
            rooms.add(room - length, row)
    return rows


def packed_rows(documents: Iterator[tuple[int | None, bytes]], width: int = WIDTH, block: int = BLOCK) -> Iterator[list[Part]]:
    """Deals documents (id, token ids) out to rows, a block of parts at a time."""
    parts = []
    for doc_id, ids in documents:
        for start in range(0, len(ids) // 4, width):
            part = (doc_id, start, ids[4 * start:4 * (start + width)])
            if len(part[2]) == 4 * width:
                yield [part]
            else:
                parts.append(part)
        if len(parts) >= block:
            yield from best_fit(parts, width)
            parts = []
    yield from best_fit(parts, width)


def matrices(docs: DataFrame, vocabulary: str, width: int = WIDTH) -> DataFrame:
    """One row for each row of the id matrix: SCHEMA.

    - input_ids, position_ids: `width` little-endian unsigned 32-bit numbers each; positions begin at 0 in each part
    - cu_seqlens: where parts begin, and where the last one ends; ids from there on are padding
    - doc_ids, starts: each part's document, and how many of its tokens came before

    A document's tokens end with an end id, so null and empty texts have one token. Tasks pack what they read and
    shuffle nothing. sequence_id is unique but has gaps between tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, rows = TaskContext.get().partitionId() << 36, []
        count = np.arange(width, dtype="<u4").tobytes()
        padding = np.full(width, PAD, "<u4").tobytes()
        for n, parts in enumerate(packed_rows(encoded(batches, vocabulary), width)):
            ids = b"".join(p[2] for p in parts)
            places = b"".join(count[:len(p[2])] for p in parts)
            ends = np.cumsum([0, *[len(p[2]) // 4 for p in parts]]).tolist()
            rows.append((first + n, ids + padding[len(ids):], places + bytes(4 * width - len(places)), ends,
                         [p[0] for p in parts], [p[1] for p in parts]))
            if len(rows) >= 1024:
                yield batch(rows, _COLUMNS)
                rows = []
        yield batch(rows, _COLUMNS)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
