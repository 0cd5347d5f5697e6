"""Token ids of whole texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The id that ends each document.
END = (1).to_bytes(4, "little")
END_OF_TEXT = {"<|endoftext|>": 50256}
#: How the vocabulary's texts are split before merging. The form with `++` never backtracks; it splits alike.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

#: White space before something else is split off before its last character, which costs the splitter a step back for each
#: character. It has a million of them, so texts with longer white space are cut there beforehand.
LONG = 500_000
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WHITE = re.compile(f"[{_SPACE}]+")


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """A file of ranks in `folder`, or else in the folder that the environment variable TOKENIZER_DIR names.

    It is read where tasks run.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a file of ranks: one base64 token and its id a line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


def _parts(text: str | None) -> Iterator[str]:
    """The text, cut where it is split anyway, so that no part has long white space before something else."""
    at = 0
    for space in _WHITE.finditer(text) if text and len(text) > LONG else ():
        if space.end() - space.start() >= LONG and space.end() < len(text):
            yield text[at:space.end() - 1]
            at = space.end() - 1
    yield (text or "")[at:]


def encoded(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[tuple[int | None, bytes]]:
    """(doc_id, ids) of each row of batches with doc_id and text; ids are little-endian unsigned 32-bit numbers.

    The end id follows the ids of the whole text. A null text is like an empty one.
    """
    ids = encoding(path).encode_to_numpy
    for rows in batches:
        for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist(), strict=True):
            yield doc_id, b"".join(ids(part, allowed_special="all").astype("<u4").tobytes() for part in _parts(text)) + END


def token_count(text: Column, path: str) -> Column:
    """How many ids a whole text has, with the one that ends it. A null text is like an empty one."""
    def counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids = encoding(path).encode_to_numpy
        for some in texts:
            yield pa.array([1 + sum(len(ids(part, allowed_special="all")) for part in _parts(t)) for t in some.to_pylist()], pa.int64())

    return F.arrow_udf(counts, "long")(text)


def batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as a batch. Whole numbers stay exact beside nulls, which a pandas column would turn into floats."""
    return pa.record_batch([pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)], schema)
