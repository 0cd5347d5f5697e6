"""Quality, language, near-duplicate and page operators against plain Python on small made-up rows."""

import random
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm import jobs, language_id, page_text, quality_classifier, quality_rules, simhash
from sluice.llm.components import components
from sluice.llm.statistics import with_statistics
from sluice.llm.training import fold

# texts made up for these tests: ordinary, repeated, odd white space, other scripts, nothing at all
TEXTS = [
    None, "", " \n\t ", "one", "one two", "a b c a b c d", "Same line\nother\nSame line\n\n \n", "x\x0by\x0cz  w\r\n", "# $5 & <b> | 100%!!",
    "été 漢字 \U0001f642 joined", "ab " * 3000, "Of of OF of the the", "w1 w2 w3 w4 w1 w2 w3 w5 w2 w3 w4",
]


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def texts(spark):
    """Documents with null columns, a repeated row and columns named like ones that operators add."""
    rows = [(i, t, None, None, None, "x") for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], None, None, None, "x")]
    return frame(spark, rows, "doc_id long, text string, lang string, source string, stats int, score string")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_statistics_equal_plain_counts(texts):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct", "n_marks"]
    found = with_statistics(texts, names).select("doc_id", "text", "score", "stats.*").collect()
    assert len(found) == len(TEXTS) + 1
    for r in found:
        w, places = words(r.text), defaultdict(list)
        for i in range(len(w) - 2):
            places[tuple(w[i:i + 3])].append(i)
        covered = {j for v in places.values() if len(v) > 1 for i in v for j in (i, i + 1, i + 2)}
        lines = [x for x in (r.text or "").split("\n") if words(x)]
        assert [r[n] for n in names] == [
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)), len(covered),
            len(set(w)), (r.text or "").count("!")], r.text
        assert r.score == "x"


def test_quality_score_on_held_out_documents(spark, sf):
    found = jobs.score_quality(spark, sf).where("held_out").join(spark.read.parquet(f"{sf}/labels.parquet"), "doc_id").collect()
    assert len(found) > 50 and sum(r.predicted == r.quality for r in found) >= 0.95 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_quality_operators_with_odd_rows_and_no_labels(spark, texts):
    none = frame(spark, [], "doc_id long, quality int, toxic int")
    scored = quality_classifier.with_score(texts, quality_classifier.learn(texts, none)).collect()
    assert len(scored) == len(TEXTS) + 1 and {r.score for r in scored} == {0.5}
    assert quality_rules.learn(texts, none) == []
    judged = quality_rules.with_verdict(texts, []).collect()
    assert all(r.kept is (not r.base_failed) for r in judged) and all(r.base_failed for r in judged if not words(r.text))
    assert quality_rules.with_verdict(texts.limit(0), []).count() == 0


def test_rules_find_a_planted_threshold(spark):
    # made-up documents: those labelled 0 are full of symbols
    rng = random.Random(1)
    rows = [(i, " ".join(f"{'#' if i % 4 == 0 else 'w'}{rng.randrange(10**5, 10**6)}" for _ in range(60))) for i in range(400)]
    docs = frame(spark, rows, "doc_id long, text string")
    labels = frame(spark, [(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int")
    rules = quality_rules.learn(docs, labels)
    assert [name for rule in rules for name, _, _ in rule] == ["symbols"]
    assert {r.doc_id for r in quality_rules.with_verdict(docs, rules).where("kept").collect()} == {i for i in range(400) if i % 4}


def test_pipeline_learns_rules_from_dropped_documents_too(spark, tmp_path):
    # made-up documents: those labelled 0 are full of symbols, and one without a label got through to this stage
    rng = random.Random(1)
    rows = [(i, " ".join(f"{'#' if i % 4 == 0 else 'w'}{rng.randrange(10**5, 10**6)}" for _ in range(60))) for i in range(404)]
    docs = frame(spark, rows, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, [(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    left = corpus_pipeline.apply_quality_rules(spark, docs.where("doc_id % 4 > 0 or doc_id = 400"), str(tmp_path))
    assert {r.doc_id for r in left.collect()} == {i for i in range(404) if i % 4}


def fingerprint(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    votes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))


def test_simhash_equals_plain_search(spark, texts, tmp_path):
    base = " ".join(f"w{i}" for i in range(400))
    docs = texts.select("doc_id", "text").union(frame(spark, [(100 + i, base + f" end{i % 40}") for i in range(80)], "doc_id long, text string"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: fingerprint(r.text) for r in docs.collect()}
    group = {i: i for i in rows}
    for _ in rows:  # the smallest id spreads over links
        group = {i: min(group[j] for j in rows if (rows[i] ^ rows[j]).bit_count() <= 2) for i in rows}
    found = jobs.find_near_duplicates(spark, str(tmp_path)).collect()
    assert len(found) == len(TEXTS) + 81
    assert all(r.fingerprint == f"{rows[r.doc_id]:016x}" and r.component_id == group[r.doc_id] for r in found)
    kept = simhash.without_near_duplicates(docs)
    assert {r.doc_id for r in kept.collect()} == set(group.values()) and kept.columns == ["doc_id", "text"]


def test_one_row_of_each_group_stays(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in ("tree", "river", "stone"))
    rows = [(1, one), (1, one), (1, two), (2, one), (0, two), (None, one), (None, three), (None, three), (5, None), (4, "")]
    docs = frame(spark, rows, "doc_id long, text string").withColumn("component", F.lit("own")).withColumn("row", F.lit(1))
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, [(r.doc_id, r.text) for r in kept.collect()])) == sorted(map(str, [(1, one), (0, two), (None, three), (4, "")]))


def test_full_tiles_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 4)
    values = [((1 << 10) - 1) ^ (1 << i) for i in range(10)]  # all alike in their counts, each two bits from each other
    links = simhash._links(frame(spark, [(v,) for v in values], "bits long"), 2, 4)
    assert {r.component for r in components(links).collect()} == {min(values)}


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 60), (60, 50), (70, 70), (None, 3)]
    found = {r.node: r.component for r in components(frame(spark, links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {50: 50, 60: 50, 70: 70}
    assert components(frame(spark, [], "a long, b long")).count() == 0


def test_language_on_held_out_documents(spark, sf):
    found = jobs.identify_languages(spark, sf).where("held_out").join(spark.read.parquet(f"{sf}/documents.parquet"), "doc_id")
    known = found.where("lang is not null and length(text) > 40").collect()
    assert len(known) > 100 and sum(r.lang == r.lang_pred for r in known) >= 0.97 * len(known)


def test_language_of_odd_rows(spark, texts):
    found = language_id.with_language(texts, language_id.learn(texts)).collect()
    assert len(found) == len(TEXTS) + 1 and {(r.lang_pred, r.score) for r in found} == {("und", 0.0)}
    learned = language_id.learn(texts.withColumn("lang", F.lit("aa")))
    by_id = {r.doc_id: r.lang_pred for r in language_id.with_language(texts, learned).collect()}
    assert by_id[0] == by_id[1] == by_id[2] == "und" and by_id[3] == "aa"


# made-up pages of one site; the slogan is the same on each, next to text that differs
PAGE = ("<html><head><title>T</title><style>p{{}}</style></head><body class='has-sidebar'><nav><ul><li><a href=/>Home</a></ul></nav>"
        "<div id=top>Best shop in town</div><div class=text><p>Story &amp; n&#111;. {0}<br>goes\n on<p>End {0}</div>"
        "<p class='cookie-notice'>We use cookies<div class=comments>First!</div><script>'<p>no'</script><!-- <p>x")


def test_page_text_drops_furniture_and_template(spark):
    article = "<body><header>H</header><article><h1>A</h1><p>Same<p>text</article><footer>F</footer>"
    rows = [(i, f"http://shop.example/{i}", PAGE.format(i), "x") for i in range(4)]
    rows += [(10 + i, "http://news.example/", article, None) for i in range(5)] + [(20, None, PAGE.format(20), None), (21, "http://a/", None, None)]
    found = {r.page_id: r.text for r in page_text.with_main_text(frame(spark, rows, "page_id long, url string, html string, text string")).collect()}
    assert [found[i] for i in range(4)] == [f"Story & no. {i} goes on\nEnd {i}" for i in range(4)]
    assert {found[10 + i] for i in range(5)} == {"A\nSame\ntext"}
    assert found[20].startswith("Best shop in town\nStory") and found[21] == ""


def test_template_within_articles(spark):
    # made-up pages: the same notice under a neutral class in every article
    page = "<body><article><h1>Day {0}</h1><div class=box>Call us today</div><p>Story {0}<p>All rights reserved</article>"
    rows = [(i, f"http://paper.example/{i}", page.format(i)) for i in range(4)]
    found = page_text.with_main_text(frame(spark, rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Day {i}\nStory {i}" for i in range(4)}


@pytest.mark.parametrize("html", [
    "<article class='post category-social'><p>Story</article>",
    "<div class='content-sidebar-wrap'><article><p>Story</article></div>",
    "<div class='content-sidebar-wrap'><main id=nav-target><p>Story</main></div><div class=sidebar>Links</div>",
    "<article><p>Story<div class=comments><article class=comment><p>First!</article></div></article>",
    "<aside><article><p>Other</article></aside><article class=widget><p>Story<p class=share-this>Share</article>",
])
def test_names_do_not_mark_articles_or_what_holds_them(html):
    assert page_text.main_text(f"<body>{html}</body>", set()) == "Story"


def test_fold_of_a_null_id(spark):
    assert spark.range(1).select(fold(F.lit(None).cast("long"), 5).alias("f")).first().f == 0


def test_large_ids_beside_null_stay_exact(spark):
    # made up for this test: different texts, and ids that a float can't hold
    ids = [2**60 + 1, None, 2**60 + 3]
    docs = frame(spark, list(zip(ids, ["the one and only text", "quite another thing here", "nothing like the others"], ["en"] * 3, strict=True)),
                 "doc_id long, text string, lang string").coalesce(1)
    assert {r.doc_id for r in simhash.without_near_duplicates(docs).collect()} == set(ids)
    assert {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()} == {(i, i) for i in ids}
    assert {r.doc_id for r in language_id.with_language(docs, language_id.learn(docs)).collect()} == set(ids)
    pages = docs.selectExpr("doc_id page_id", "'http://a.example/' url", "text html")
    assert {r.page_id for r in page_text.with_main_text(pages).collect()} == set(ids)


def test_a_site_without_telling_names_loses_its_menus(spark):
    # a site made up for this test: only divisions with meaningless classes; links differ from page to page
    rng = random.Random(1)
    some = lambda n: " ".join(rng.choice("the of story about water river stone old and new".split()) for _ in range(n))
    rows, want = [], {}
    for i in range(8):
        title, first, second = f"Title {i}", some(60), f"See <a href=x>{some(9)}</a>"
        links = "".join(f"<li><a href=/{some(1)}>{some(2)}</a></li>" for _ in range(6))
        rows.append((i, f"https://site.example/{i}", f"<html><body><div class=x1><ul>{links}</ul></div><div class=x2><h1>{title}</h1><p>{first}</p><p>{second}</p></div>"
                     f"<div class=x3>{some(6)}</div></body></html>"))
        want[i] = "\n".join([title, first, re.sub("<[^>]*>", "", second)])
    found = page_text.with_main_text(frame(spark, rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == want


@pytest.mark.parametrize(("html", "text"), [
    ('<script src="x.js"/>code</script><p>Story</p>', "Story"),
    ("<p>Story</p><div class=replies>Nice!</div><div class=user-reviews>Bad.</div>", "Story"),
    ("<p>See <a href=x>a long linked headline here</a></p>", "See a long linked headline here"),
    ('<p>A <a href="x"">linked</a> "word"</p>', 'A linked "word"'),
    ("<p title='a > b' id=c>Story</p>" + "<p>long</p>" * 50_000, "\n".join(["Story"] + ["long"] * 50_000)),
])
def test_odd_markup(html, text):
    assert page_text.main_text(f"<body>{html}</body>", set()) == text


def test_no_pages(spark):
    assert page_text.with_main_text(frame(spark, [], "page_id long, url string, html string")).count() == 0
