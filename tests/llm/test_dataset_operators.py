"""Decontamination, manifest and hard negatives against plain Python on small made-up rows."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import decontamination, hard_negatives, jobs, manifest

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_hits(texts, items, window):
    """(n_words, hit places, ids of items) of each text, by comparing every place with every window."""
    windows = {}
    for item_id, text in items:
        words = WORD.findall(small(text))
        length = min(window, len(words))
        for at in range(len(words) - length + 1 if words else 0):
            windows.setdefault(tuple(words[at:at + length]), set()).add(item_id)
    for text in texts:
        words, hit, own = WORD.findall(small(text)), set(), set()
        for at in range(len(words)):
            for length in range(1, window + 1):
                if found := windows.get(tuple(words[at:at + length])) if at + length <= len(words) else None:
                    hit |= set(range(at, at + length))
                    own |= found
        yield len(words), sorted(hit), own


# texts and items made up for this test: few different words, so that passages repeat; odd separators, other scripts, nothing
RNG = random.Random(7)
TEXTS = [None, "", " -- ", "A b", "été-漢字 x1", "a b" * 3000] + [
    "".join(RNG.choice(["a", "B", "c", "d", "é"]) + RNG.choice([" ", ", ", "\n", "\x00"]) for _ in range(RNG.randint(1, 60))) for _ in range(80)]
ITEMS = [(1, "a b c d a"), (2, "A, B. c"), (2, "d d d d"), (3, None), (4, "..."), (None, "é é c"), (5, "a b c d a"), (6, "漢字")] + [
    (10 + i, " ".join(RNG.choice("abcdé") for _ in range(9))) for i in range(20)]


@pytest.fixture(scope="module")
def texts(spark):
    """Null and large ids, and columns named like ones that the operators add."""
    rows = [(None if i == 7 else 2**60 + i, t, "x", "y", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, hits string, row string, n int")


@pytest.mark.parametrize("set_words", [decontamination.SET_WORDS, 60])
def test_hits_equal_comparing_all_windows(spark, texts, set_words):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = {r.n: r for r in decontamination.with_hits(texts, items, 4, set_words).collect()}
    for i, (n_words, hit, own) in enumerate(plain_hits(TEXTS, ITEMS, 4)):
        r = found[i]
        assert (r.hits.n_words, r.hits.n_hit, set(r.hits["items"])) == (n_words, len(hit), own), TEXTS[i]
        assert [p for s in r.hits.spans for p in range(s.start, s.end)] == hit
        assert r.doc_id == (None if i == 7 else 2**60 + i) and r.row == "y"


def test_passages_are_cut_out(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"Before it, {passage.upper()}! And much more after it, as long as this is."), (2, passage), (3, None), (4, "fine")],
                                 "doc_id long, text string")
    kept = decontamination.without_passages(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {1: "Before it, ! And much more after it, as long as this is.", 3: None, 4: "fine"}


def test_no_documents_and_no_items(spark, texts):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.with_hits(texts, none).where("hits.n_hit > 0 or size(hits.items) > 0").count() == 0
    assert decontamination.with_hits(texts.limit(0), none).count() == 0


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_above(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def test_proofs_equal_a_plain_tree(spark):
    sizes = {None: 1, "b": 17, "a": 300, "": 5000, **{f"s{i}": 2 for i in range(20)}}  # 5,000 leaves are more than one block
    rows = [(2**60 + i, source) for source, n in sizes.items() for i in range(n)] + [(None, "b"), (None, "b")]
    df = spark.createDataFrame(rows, "doc_id long, source string").withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("source")))
    found = manifest.with_proofs(df.repartition(5), "source", "leaf", ["doc_id"])
    field = lambda v: "-" if v is None else f"{len(str(v))}:{v}"
    by_source = {s: levels_above([digest([field(i), field(s)]) for i in sorted((r[0] for r in rows if r[1] == s), key=lambda i: i or 0)]) for s in sizes}
    names = sorted(sizes, key=lambda s: (s is not None, s or ""))
    top = levels_above([by_source[s][-1][0] for s in names])
    got = found.withColumn("again", manifest.folded(F.col("leaf"), F.col("proof"))).withColumn("other", manifest.folded(F.lit("0"), F.col("proof"))).collect()
    assert len(got) == len(rows)
    for r in got:
        beside = []
        for levels, leaf in ((by_source[r.row.source], r.leaf), (top, r.subroot)):
            at = levels[0].index(leaf)
            for nodes in levels[:-1]:
                run = at - at % 16
                beside.append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 16])))
                at //= 16
        # of two equal leaves, index() finds the first; their proofs differ
        assert r.row.doc_id is None or [tuple(level) for level in r.proof] == beside
        assert r.subroot == by_source[r.row.source][-1][0] and r.root == top[-1][0] == r.again != r.other
    assert manifest.with_proofs(df.limit(0), "source", "leaf", ["doc_id"]).count() == 0


def test_changed_documents_fail_the_check(spark, odd):
    found = jobs.prove_documents(spark, odd).join(spark.read.parquet(f"{odd}/documents.parquet"), "doc_id").collect()
    for r in found:
        changed = r.text is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and small(r.text) != r.text
        assert r.verified is (not changed)


@pytest.mark.parametrize("blocks", [None, (40, 3)])
def test_hard_negatives_equal_comparing_all_pairs(spark, monkeypatch, blocks):
    if blocks:  # as if there were too many rows for one task
        monkeypatch.setattr(hard_negatives, "ROW_BLOCK", blocks[0])
        monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[1])
    rng = random.Random(11)
    rows = [(i, rng.randint(0, 3), [rng.randint(-40, 60) for _ in range(20)]) for i in range(300)]
    rows += [(1000 + i, i % 2, rows[5][2]) for i in range(60)]  # many copies of one vector: ties
    rows += [(2000, 9, [1, 2]), (2001, 0, [0] * 20), (2002, 1, [-x for x in rows[5][2]])]  # alone in its class; short; zero; opposite
    odd_rows = [(None, 1, [1]), (3000, None, [1]), (3001, 1, None), rows[0]]
    schema = "vec_id long, label int, v array<long>, extra string"
    df = spark.createDataFrame([(*r, "x") for r in rows + odd_rows], schema).withColumn("is_anchor", F.col("vec_id") % 10 == 0)
    want = set()
    for a, label, v in rows:
        if a % 10 == 0:
            score = {i: sum(x * y for x, y in zip(v, w, strict=False)) for i, _, w in rows}
            order = sorted((i for i in score if i != a), key=lambda i: (-score[i], i))
            labels = {i: x for i, x, _ in rows}
            for p in [i for i in order if labels[i] == label][:5]:
                window = [i for i in order if labels[i] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
                want |= {(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(window[:10])}
    found = [tuple(r) for r in hard_negatives.mined(df).collect()]
    assert len(found) == len(want) > 500 and set(found) == want
    assert hard_negatives.mined(df.limit(0)).count() == 0


def test_index_leaves_out_dimensions_and_loses_no_pair():
    rng = np.random.default_rng(3)
    vectors, anchors = rng.integers(-50, 50, (400, 30)).astype(float), rng.integers(-50, 50, (20, 30)).astype(float)
    scores = anchors @ vectors.T
    threshold = np.quantile(scores, 0.98, axis=1)
    index = hard_negatives.Index(vectors, (threshold / np.linalg.norm(anchors, axis=1)).min())
    assert index.skipped.max() > 0 and not math.isinf(threshold.min())
    i, j, found = index.reach(anchors, threshold)
    assert set(zip(i.tolist(), j.tolist(), strict=True)) == set(zip(*map(np.ndarray.tolist, np.nonzero(scores >= threshold[:, None])), strict=True))
    assert (found == scores[i, j]).all()
