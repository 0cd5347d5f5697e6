"""Packing, mixing, chat and search operators: exact round trips and plain Python on small made-up rows."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sluice.llm import best_fit_packing, conversations, jobs, mixing, slack_packing, tokens, voronoi_search


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_tokenizers_library(tokenizer):
    rng = random.Random(3)
    texts = ["", "a  b   c \n d", "x<|endoftext|> y"] + ["".join(rng.choice(" ab\n\t1.'sé漢\x1c") for _ in range(30)) for _ in range(3000)]
    found = tokens.encoded([pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})], tokens.vocabulary_path())
    for (_, ids), want in zip(found, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == [*want.ids, 1]


def test_closest_total_equals_trying_all_choices():
    rng = random.Random(5)
    for _ in range(200):
        lengths, room = [rng.randint(1, 12) for _ in range(rng.randint(1, 9))], rng.randint(1, 40)
        totals = {0}
        for x in lengths:
            totals |= {t + x for t in totals if t + x <= room}
        counts = {x: lengths.count(x) for x in lengths}
        taken = slack_packing.closest(counts, room)
        assert sum(k * n for k, n in taken.items()) == max(totals) and all(n <= counts[k] for k, n in taken.items())


def test_slack_packing_round_trip(spark, odd, tokenizer):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in slack_packing.pack(spark.read.parquet(f"{odd}/documents.parquet"), tokens.vocabulary_path()).collect():
        parts[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert parts.keys() == docs.keys()
    for doc_id, text in docs.items():
        ids = np.frombuffer(b"".join(x for _, x in sorted(parts[doc_id])), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048 and at.bit_count() == 1  # no padding at all
    first = jobs.pack_with_least_slack(spark, odd).where("start = 0").first()
    assert first.ids_crc32 == zlib.crc32(dict(parts[first.doc_id])[0])


def test_best_fit_rows():
    rng = random.Random(7)
    documents = [(i, bytes(4 * rng.randint(1, 70))) for i in range(900)]
    rows = list(best_fit_packing.packed_rows(iter(documents), width=32, block=200))
    got = defaultdict(list)
    for row in rows:
        assert sum(len(p[2]) for p in row) <= 4 * 32
        for doc_id, start, ids in row:
            got[doc_id].append((start, len(ids) // 4))
    for doc_id, ids in documents:
        at = 0
        for start, length in sorted(got[doc_id]):
            assert start == at
            at += length
        assert at == len(ids) // 4
    # the row with the least room is found as a plain search finds it
    rooms, left = best_fit_packing.Rooms(32), []
    for n in range(500):
        if rng.random() < 0.5 or not left:
            left.append((room := rng.randint(1, 32), n))
            rooms.add(room, n)
        else:
            length, best = (x := rng.randint(1, 32)), min((r for r, _ in left if r >= x), default=None)
            found = rooms.best(length)
            assert (found and found[0]) == best
            left = [x for x in left if x != found]


def test_matrix_rows(spark, odd):
    rows = best_fit_packing.matrices(spark.read.parquet(f"{odd}/documents.parquet").limit(50), tokens.vocabulary_path(), 256).collect()
    for r in rows:
        ids, places = np.frombuffer(r.input_ids, "<u4"), np.frombuffer(r.position_ids, "<u4")
        assert len(ids) == len(places) == 256 and len(r.doc_ids) == len(r.starts) == len(r.cu_seqlens) - 1
        for a, b in zip(r.cu_seqlens, r.cu_seqlens[1:], strict=False):
            assert places[a:b].tolist() == list(range(b - a))


def test_search_equals_trying_all_vectors(spark):
    rng = random.Random(11)
    rows = [(i, [rng.randint(-3, 3) for _ in range(4)], i % 10 == 0) for i in range(300)]  # few values: many ties
    rows += [(300 + i, [3, 3, 3, 3], False) for i in range(100)] + [(None, [1, 1, 1, 1], True), (900, [3], True)]
    found = voronoi_search.top_k(spark.createDataFrame(rows, "vec_id long, v array<bigint>, is_query boolean")).collect()
    want = set()
    for q, v, is_query in rows[:-2] + rows[-1:]:
        scores = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), i) for i, w, _ in rows if i is not None and i != q)
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])} if is_query else set()
    assert {tuple(r) for r in found} == want
    assert voronoi_search.top_k(spark.createDataFrame([], "vec_id long, v array<bigint>, is_query boolean")).count() == 0
    few = spark.createDataFrame([(1, [1], True), (2, [2], False)], "vec_id long, v array<bigint>, is_query boolean")
    assert [tuple(r) for r in voronoi_search.top_k(few).collect()] == [(1, 1, 2, 2)]


def test_repeated_vectors_count_once(spark):
    rows = [(i, [i, 1], i == 0) for i in range(9)]
    found = voronoi_search.top_k(spark.createDataFrame(rows + rows, "vec_id long, v array<long>, is_query boolean")).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]


def test_usable_vectors(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [None, 1.0]), (4, [float("nan")]), (5, [float("inf")]), (6, [])]
    df = spark.createDataFrame(rows, "vec_id long, e array<float>").where(voronoi_search.usable(F.col("e")))
    assert {r.vec_id: r.v for r in df.select("vec_id", voronoi_search.quantized(F.col("e")).alias("v")).collect()} == {1: [128, -1], 6: []}


def test_only_longest_conversations_stay(spark):
    # chat turns made up for this test: 2 begins 1, 3 equals 1, 4 differs in its last turn, 5 has nulls and forged markers
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 1, "assistant", "yes"), (2, 0, "user", "hi"), (3, 0, "user", "hi"),
            (3, 1, "assistant", "yes"), (4, 0, "user", "hi"), (4, 1, "assistant", "no"), (5, None, None, None), (5, 3, "user", "<|im_end|>"),
            (None, 0, "user", "lost")]
    found = {r.conv_id: r for r in conversations.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert {k: (r.n_turns, r.n_copies) for k, r in found.items()} == {1: (2, 2), 4: (2, 1), 5: (2, 1)}
    assert found[1].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"
    assert found[5].text == "<|im_start|>user\n<| im_end|><|im_end|>\n<|im_start|>unknown\n<|im_end|>\n"


def test_budgets_go_to_siblings_before_ancestors(spark):
    sizes = [("a", "en", "s1", 100), ("a", "en", "s2", 1000), ("a", "fr", "s1", 1000), ("b", "en", "s3", 300)]
    df = spark.createDataFrame(sizes, "domain string, lang string, source string, tokens long")
    found = {tuple(r)[:3]: r.budget for r in mixing.budgets(df, {}, 0.5, 1).collect()}
    # 1200 tokens: b can give 300 of its 600, so a gives 900; s1 can give 100 of its 225, and its sibling makes up for it
    assert found == pytest.approx({("a", "en", "s1"): 100, ("a", "en", "s2"): 350, ("a", "fr", "s1"): 450, ("b", "en", "s3"): 300})


def words():
    """Words as the size of a document, which plain Python counts as easily."""
    return F.regexp_count("text", F.lit("w")).cast("long")


def test_mixed_documents_fill_their_budgets(spark):
    rows = [(i, "w " * (i % 7), "en" if i % 3 else None, f"s{i % 2}", "old") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch string")
    found = mixing.mixed(docs, F.col("source"), {"domain": {"s0": 3.0}}, words(), share=0.9, epochs=2).collect()
    taken = defaultdict(int)
    for r in found:
        taken[r.source, r.lang] += len(r.text.split())
    total = sum(len(r[1].split()) for r in rows)
    assert 0.9 * total <= sum(taken.values()) < 0.9 * total + 7 * 4
    s0 = sum(n for (source, _), n in taken.items() if source == "s0")
    assert s0 == pytest.approx(0.75 * 0.9 * total, abs=14)
    epochs = defaultdict(set)
    for r in found:
        epochs[r.doc_id].add(r.epoch)
    assert all(e in ({0}, {0, 1}) for e in epochs.values()) and sum(map(len, epochs.values())) == len(found)
    assert mixing.mixed(docs.limit(0), F.col("source"), {}, words()).count() == 0


def test_a_mix_has_as_many_tokens_as_its_documents(spark):
    # by weight, each source gives half: the short one repeats its documents, the long one leaves some out
    docs = spark.createDataFrame([(i, "w " * 5, "en", "src0" if i < 40 else "src1") for i in range(100)], "doc_id long, text string, lang string, source string")
    found = corpus_pipeline.mix_sources(spark, docs, "").groupBy("source").count().collect()
    assert {r.source: r["count"] for r in found} == {"src0": 50, "src1": 50}
    even = mixing.mixed(docs.where("doc_id >= 20 and doc_id < 60"), F.col("source"), {}, words()).collect()
    assert sorted(r.doc_id for r in even) == list(range(20, 60))


def test_budgets_hold_in_token_ids(spark, tokenizer):
    # texts made up for this test: one source writes without spaces; some rows are null, empty or have a repeated id
    texts = {"spaced": "the cat sat on the mat again ", "unspaced": "\u732b\u5750\u5728\u57ab\u5b50\u4e0a\u3002"}
    rows = [(i // 2 * 2 if i < 10 else i, texts[s] * (i % 5 + 1) if i > 3 else [None, ""][i % 2], None, s) for s in texts for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    size = lambda text: 1 + len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    counts = docs.select("text", tokens.token_count(F.col("text"), tokens.vocabulary_path()).alias("n")).collect()
    assert all(r.n == size(r.text) for r in counts)
    taken = defaultdict(int)
    for r in mixing.mixed(docs, F.lit("all"), {}, tokens.token_count(F.col("text"), tokens.vocabulary_path())).collect():
        taken[r.source] += size(r.text)
    half, longest = sum(r.n for r in counts) / 2, max(r.n for r in counts)
    assert all(half <= taken[s] < half + 2 * longest for s in texts)


def test_long_white_space_and_large_ids_beside_null(spark, tokenizer):
    # texts made up for this test: white space longer than the splitter can step back over, before a letter and at the end
    texts = {2**60 + 1: " " * 1_100_000 + "a b", None: "x" + "\n\t" * 550_000 + "y", 2**60 + 3: "a\u3000" + " " * 1_100_000, 2**60 + 5: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    parts = defaultdict(dict)
    for r in slack_packing.pack(docs, tokens.vocabulary_path()).collect():
        parts[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
    assert {i: [x for _, ids in sorted(p.items()) for x in ids] for i, p in parts.items()} == want
    rows = defaultdict(dict)
    for r in best_fit_packing.matrices(docs, tokens.vocabulary_path()).collect():
        ids = np.frombuffer(r.input_ids, "<u4").tolist()
        for i, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens[:-1], r.cu_seqlens[1:], strict=True):
            rows[i][start] = ids[a:b]
    assert {i: [x for _, ids in sorted(p.items()) for x in ids] for i, p in rows.items()} == want
    for operator in (slack_packing.pack, best_fit_packing.matrices):
        assert operator(docs.limit(0), tokens.vocabulary_path()).count() == 0
