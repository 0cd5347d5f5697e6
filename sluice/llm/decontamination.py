"""Benchmark decontamination: finds passages of test items in training texts, so that they or their documents can go.

Every run of ten words of a test item is a window. The windows' hashes are broadcast as a set, and each text is scanned
once, in place. Where a hash is in the set, the words themselves are compared, so no hit is by chance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import work_dir

WINDOW = 10
#: Words of test items in one broadcast set, up to chance and the length of one item. It takes some 40 bytes for each.
SET_WORDS = 2_000_000
#: Bytes of a text that are split at once, and words that are hashed at once.
PIECE, WORDS_AT_ONCE = 1 << 22, 1 << 20

#: Letters A to Z become small. Digits, letters and all bytes of other scripts stay. The rest separates words.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _plain(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN)


def _pieces(data: bytes) -> Iterator[list[bytes]]:
    """The words, some megabytes at a time, so that memory doesn't follow a text's length."""
    at = 0
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def _rows(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return words[starts[:, None] + np.arange(length)]


class Windows:
    """The windows of some test items, to be looked up in texts given as word numbers."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int = WINDOW) -> None:
        self.numbers: dict[bytes, int] = {}
        self.items = [item_id for item_id, _ in items]
        texts = [[self.numbers.setdefault(w, len(self.numbers) + 1) for part in _pieces(_plain(text)) for w in part] for _, text in items]
        self.words = np.array([w for words in texts for w in words], np.int32)
        sizes = np.array([len(words) for words in texts], np.int64)
        short = np.minimum(sizes, window)
        many = np.where(sizes > 0, sizes - short + 1, 0)  # windows of each item
        owners = np.repeat(np.arange(len(sizes)), many)
        starts = np.arange(len(owners)) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(many) + many, many)
        self.prime, self.lengths = np.uint64(0x9E3779B97F4A7C15), sorted(set(short[sizes > 0].tolist()))
        while not self._arrange(owners, starts, short[owners]):
            self.prime += np.uint64(2)

    def _arrange(self, owners: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> bool:
        """For each length: the hashes of its windows, where one of each lies, and its items. False if different windows share a hash."""
        self.sets = {}
        for length, hashes in self._hashes(self.words):
            own = np.flatnonzero(lengths == length)
            own = own[np.argsort(hashes[starts[own]], kind="stable")]
            found = hashes[starts[own]]
            new = np.concatenate([[True], found[1:] != found[:-1]])
            firsts, bounds = starts[own[new]], np.append(np.flatnonzero(new), len(own))
            if (_rows(self.words, starts[own], length) != _rows(self.words, np.repeat(firsts, np.diff(bounds)), length)).any():
                return False
            maybe = np.zeros(1 << max(20, len(firsts).bit_length() + 4), bool)
            maybe[found & np.uint64(len(maybe) - 1)] = True
            self.sets[length] = maybe, found[new], firsts, bounds, owners[own]
        return True

    def _hashes(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each length of windows, the hash of as many words from each word on."""
        rolling, words = np.zeros(len(words) + 1, np.uint64), words.astype(np.uint64)
        for length in range(1, min(len(words), max(self.lengths, default=0)) + 1):
            rolling = rolling[:-1] * self.prime + words[length - 1:]
            if length in self.lengths:
                yield length, rolling ^ (rolling >> np.uint64(29))

    def number(self, text: str | None) -> np.ndarray:
        """A text as word numbers; 0 stands for every word that no item has."""
        parts = [np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words)) for words in _pieces(_plain(text))]
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
        """Which words lie in an occurrence of a window; and place, length and number of the window of each occurrence."""
        marks, found = np.zeros(len(words) + 1, np.int64), []
        for length, hashes in self._hashes(words):
            maybe, known, firsts, _, _ = self.sets[length]
            places = np.flatnonzero(maybe[hashes & np.uint64(len(maybe) - 1)])
            near = np.minimum(np.searchsorted(known, hashes[places]), len(known) - 1)
            same = (_rows(words, places, length) == _rows(self.words, firsts[near], length)).all(axis=1)
            places, near = places[same], near[same]
            marks[places] += 1
            marks[places + length] -= 1
            found += zip(places.tolist(), [length] * len(places), near.tolist(), strict=True)
        return np.cumsum(marks[:-1]) > 0, sorted(found)

    def item_ids(self, length: int, number: int) -> list[int | None]:
        """The items that have a window."""
        _, _, _, bounds, owners = self.sets[length]
        return [self.items[i] for i in owners[bounds[number]:bounds[number + 1]]]


#: What is known of a text: its words, how many are hit, where (word numbers from, to), and the items they come from.
HITS = "struct<n_words:bigint, n_hit:bigint, spans:array<struct<start:bigint, end:bigint>>, items:array<bigint>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_HITS = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", _SPANS), ("items", pa.list_(pa.int64()))])


def _scanned(texts: pa.Array, before: pa.Array, windows: Windows) -> Iterator[dict]:
    """The fields of HITS for each text, with the hits `before`. Texts are looked up many at a time, with a 0 between them."""
    waiting, size = [], 0

    def look_up() -> Iterator[dict]:
        hit, found = windows.find(np.concatenate([part for words, _ in waiting for part in (words, np.zeros(1, np.int32))]))
        at = i = 0
        for words, known in waiting:
            end, own, new = at + len(words), set(known["items"] if known else ()), set()
            while i < len(found) and found[i][0] < end:
                new.add(found[i][1:])
                i += 1
            own.update(item_id for window in new for item_id in windows.item_ids(*window))
            here = hit[at:end]
            for span in known["spans"] if known else ():
                here[span["start"]:span["end"]] = True
            edges = np.flatnonzero(np.diff(here, prepend=False, append=False)).reshape(-1, 2).tolist() if own else []
            yield {"n_words": len(words), "n_hit": int(here.sum()), "spans": [{"start": a, "end": b} for a, b in edges], "items": list(own)}
            at = end + 1

    for text, known in zip(texts, before, strict=True):
        waiting.append((windows.number(text.as_py()), known.as_py()))
        size += len(waiting[-1][0])
        if size >= WORDS_AT_ONCE:
            yield from look_up()
            waiting, size = [], 0
    if waiting:
        yield from look_up()


def _scan_for(windows: Broadcast) -> Callable[..., Column]:
    @F.arrow_udf(HITS)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        return pa.array(_scanned(texts, before, windows.value), _HITS)

    return scan.asNondeterministic()  # so that the optimizer doesn't copy it into each use of its fields


def with_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, set_words: int = SET_WORDS) -> DataFrame:
    """`docs` with a column `hits` (HITS), which replaces one of that name.

    A to Z are lower-cased, and words are runs of digits, letters a to z and characters outside ASCII. A word is hit
    if it lies in an occurrence of a window, which is `window` words of an item in a row, or a shorter item as a
    whole. `items` has the item_ids of the windows that occur, each once. Null texts have no words. Items that share an
    id are one item, and a null id is an id like any other. Items without words, and an empty `benchmark`, hit nothing.

    Texts are scanned in place and nothing is shuffled. `benchmark` (item_id, text) is broadcast while it has at most
    `set_words` words. A larger one is dealt into sets of that size; each takes a scan of its own, and between
    scans the documents are written to the shared work folder.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    sets = (items.agg(F.sum(F.regexp_count("text", F.lit("[0-9A-Za-z\\x{80}-\\x{10FFFF}]+")))).first()[0] or 0) // set_words + 1
    found = docs.withColumn("hits", F.lit(None).cast(HITS))
    for i in range(sets):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(sets)) == i).collect()
        windows = spark.sparkContext.broadcast(Windows([tuple(r) for r in some], window))
        found = found.withColumn("hits", _scan_for(windows)("text", "hits"))
        if i + 1 < sets:
            path = work_dir(spark, "decontamination")
            found.write.parquet(path)
            found = spark.read.parquet(path)
    return found


def _cut(text: str, spans: list[dict]) -> str:
    data = text.encode("utf-8", "surrogatepass")
    inside = np.frombuffer(data.translate(_PLAIN), np.uint8) != 32
    words = np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2)
    kept, at = [], 0
    for span in spans:
        kept.append(data[at:words[span["start"], 0]])
        at = words[span["end"] - 1, 1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def without_passages(docs: DataFrame, benchmark: DataFrame, most: float = 0.5) -> DataFrame:
    """`docs` without passages of test items; documents with more than the share `most` of their words hit go as a whole.

    What is cut reaches from a passage's first word to its last one. Other texts, null ones too, stay as they are.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array((_cut(t, s) if t and s else t for t, s in zip(texts.to_pylist(), spans.to_pylist(), strict=True)), pa.string())

    found = with_hits(docs, benchmark).where(F.col("hits.n_hit") <= most * F.col("hits.n_words"))
    text = F.when(F.col("hits.n_hit") > 0, cut("text", "hits.spans")).otherwise(F.col("text"))
    return found.withColumn("text", text).select([f"`{c}`" for c in docs.columns if c != "hits"])
