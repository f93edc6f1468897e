"""Every corpus operator on small odd tables, against brute force."""

import collections
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from colscope.llm import (decontamination, extraction, jaccard_join, language_id, mixing, pseudonyms,
                          quality_rules, sharding, url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{i % 997}x{i}" for i in range(20_000))
# Invented texts: nulls, blanks, copies, near copies, a very long one.
BASE = " ".join(f"alpha{i} beta{i * 7 % 13}" for i in range(60))
TEXTS = [BASE, BASE, BASE.replace("alpha30", "gamma"), None, "", " \n\t", "one two", "one two", LONG,
         "é" * 70, "é" * 70 + "!", "ab" * 60, BASE[:200], "12 34", "unrelated words stand here alone today",
         # Passages that repeat within a document and, in part, in earlier ones.
         f"{BASE[300:420]} again {BASE[300:420]} and {BASE[310:400]}", f"{BASE[300:420]} again {BASE[300:420]} !"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None, "de"][i % 3], ["b", None, "a"][i % 3], "clash", 1, 2)
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                       "size string, shard int, part int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def shingles(text):
    words = WORD.findall(text or "")
    width = min(5, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if width else set()


def test_near_duplicates_match_brute_force(docs, empty):
    got = {r.doc_id: r for r in jaccard_join.near_duplicates(docs).collect()}
    sets = [shingles(t) for t in TEXTS]
    for i, own in enumerate(sets):
        alike = [j for j, s in enumerate(sets)
                 if i == j or own and s and len(own & s) >= 0.8 * len(own | s)]
        assert got[i].class_id == min(alike)
        assert got[i].n_links == len({frozenset(sets[j]) for j in alike} - {frozenset(own)})
        assert got[i].n_copies == sum(bool(own) and s == own for s in sets) - bool(own)
    assert jaccard_join.near_duplicates(empty).count() == 0
    assert sorted(r.doc_id for r in jaccard_join.drop_near_duplicates(docs).collect()) == sorted(
        {r.class_id for r in got.values()})


def test_large_groups_of_near_copies_stay_whole(spark):
    # More near copies than one block or one brute-force group holds.
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join(words[:i % 90] + [f"new{i}"] + words[i % 90 + 1:]) for i in range(1200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = jaccard_join.near_duplicates(rows).collect()
    assert {r.class_id for r in got} == {0}
    sets = [shingles(t) for t in texts]
    for r in got[::300]:
        own = sets[r.doc_id]
        assert r.n_links == sum(len(own & s) >= 0.8 * len(own | s) for s in sets) - 1


def test_one_row_is_left_of_repeated_rows_and_missing_ids(spark):
    other = BASE.replace("alpha", "omega")
    near = other.replace("omega30", "gamma")
    rows = [(5, BASE), (5, BASE), (7, BASE), (None, BASE), (None, other), (None, other), (None, near),
            (8, "alone here"), (8, "another text of the same id"), (None, None), (None, None), (9, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in jaccard_join.drop_near_duplicates(table).collect()]
    assert sum(t in (other, near) and i is None for i, t in kept) == 1
    assert sorted((i or 0, t or "") for i, t in kept if t not in (other, near)) == [
        (0, ""), (0, ""), (5, BASE), (8, "alone here"), (8, "another text of the same id"), (9, "")]


def test_shards_are_balanced_and_slots_have_no_gaps(spark, docs, empty):
    dims = {"length": F.octet_length("text"), "source": F.crc32(F.col("source").cast("binary"))}
    got = sharding.assign_shards(docs, dims, shards=3).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(TEXTS)))
    for r in got:
        data = (TEXTS[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(empty, dims, shards=3).count() == 0
    even = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    sizes = [r["sum(size)"] for r in sharding.assign_shards(even, {"n": F.lit(1)}, target_bytes=10_000)
             .groupBy("shard").sum("size").collect()]
    assert len(sizes) == 7 and max(sizes) < 1.03 * min(sizes)


def test_equal_texts_share_a_shard_where_sizes_allow_it(spark):
    pairs = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(
        F.concat(F.floor(F.col("id") / 2).cast("string"), F.lit(" ")), 200).alias("text"))
    got = sharding.assign_shards(pairs, {"length": F.octet_length("text")}, shards=16)
    assert got.groupBy("text_crc32").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    sizes = [r[1] for r in got.groupBy("shard").sum("size").collect()]
    assert len(sizes) == 16 and max(sizes) < 1.25 * min(sizes)


def test_sharded_rows_keep_their_columns(docs, empty):
    dims = {"length": F.octet_length("text")}
    repeated = docs.union(docs)
    got = sharding.shard_rows(repeated, dims, shards=3)
    assert got.columns == ["doc_id", "text", "lang", "source", "part", "size", "text_crc32", "shard", "slot"]
    rows = got.collect()
    assert collections.Counter((r.doc_id, r.text, r.lang, r.part) for r in rows) == collections.Counter(
        (r.doc_id, r.text, r.lang, r.part) for r in repeated.collect())
    small = sharding.assign_shards(repeated, dims, shards=3).collect()
    assert sorted((r.shard, r.slot, r.doc_id) for r in rows) == sorted((r.shard, r.slot, r.doc_id) for r in small)
    assert sharding.shard_rows(empty, dims, shards=3).count() == 0


def test_mix_takes_the_exact_budget(docs, empty):
    got = mixing.mix_plan(docs, weights=(3, 1, 2), share=1.5, max_epochs=2).collect()
    size = {i: len(WORD.findall(t or "")) for i, t in enumerate(TEXTS)}
    by_source = {k: sum(size[i] for i in range(len(TEXTS)) if i % 3 == k) for k in range(3)}
    targets, taken = {}, collections.Counter()
    for r in got:
        assert r.size == size[r.doc_id] and r.source_size == by_source[r.doc_id % 3]
        assert 0 <= r.taken <= 2 * r.size
        targets[r.doc_id % 3] = r.target
        taken[r.doc_id % 3] += r.taken
    # Sources in order a, b, null weigh 3, 1, 2; share out by repeated filling.
    weight, want, open_ = {2: 3, 0: 1, 1: 2}, {}, {0, 1, 2}
    while open_:
        left = 1.5 * sum(by_source.values()) - sum(want.values())
        part = {k: left * weight[k] / sum(weight[j] for j in open_) for k in open_}
        full = {k for k in open_ if part[k] >= 2 * by_source[k]}
        want |= {k: 2 * by_source[k] for k in full} if full else part
        open_ = open_ - full if full else set()
    for k in targets:
        assert targets[k] == pytest.approx(want[k]) and abs(taken[k] - want[k]) <= 1
    assert mixing.mix_plan(empty, weights=(1,)).count() == 0
    assert mixing.mix_documents(docs, weights=(3, 1, 2)).columns == docs.columns


def test_quality_counts_match_brute_force(docs):
    rows = docs.select("doc_id", quality_rules.text_counts(F.col("text")).alias("c")).collect()
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        words = WORD.findall(text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
        assert (r.c.words.n, r.c.words.repeat) == (len(words), len(inside))
        assert r.c.word_chars == sum(map(len, words))


def test_cutoffs_bound_the_good_text_they_reject(spark, docs, empty):
    assert quality_rules.binomial_at_most(2, 10, 0.5) == pytest.approx(56 / 1024)
    assert quality_rules.binomial_at_most(10_000, 1_000_000, 0.01) == pytest.approx(0.5, abs=0.01)
    counts = [("en", 0, 10, 5000, 0), ("en", 0, 90, 2, 400), ("de", 0, 90, 0, 4)]
    assert quality_rules.choose_cutoffs(counts, 1, 0.01, 0.05, 10) == {("en", 0): 90}
    labels = spark.createDataFrame([(0, 1), (2, None), (None, 0)], "doc_id long, quality int")
    score = {"symbols": F.col("counts.n_symbols") / 10}
    short = F.col("counts.words.n") < 3
    got = quality_rules.judge_quality(docs, labels, score, short).collect()
    assert {r.doc_id for r in got if r.kept} == {
        i for i, t in enumerate(TEXTS) if len(WORD.findall(t or "")) >= 3}
    assert quality_rules.judge_quality(empty, labels, score, short).count() == 0


def test_few_labels_suffice_for_a_cutoff(spark):
    # Invented texts; bad ones are full of symbols. "xx" has too few labels of its own.
    rows = [(i, "plain words " * 5 + ("# " * 9 if i % 5 == 0 else "") + str(i), "xx" if i % 50 < 2 else "yy", int(i % 5 > 0))
            for i in range(500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    scores = {name: F.col("counts")[name] / 40 for name in ("n_symbols", "n_capitals", "n_exclamations")}
    got = quality_rules.judge_quality(table, table, scores, F.lit(False)).collect()
    assert all(r.kept == (r.doc_id % 5 > 0) for r in got)
    assert {tuple(r.failed_rules) for r in got} == {(), ("n_symbols",)}


def test_leaks_are_found_despite_replaced_words(spark, docs, empty):
    item = [f"item{i}" for i in range(30)]
    changed = ["new" if i % 7 == 3 else w for i, w in enumerate(item)]
    texts = [LONG + " " + " ".join(item) + " " + LONG, "Well, " + ", ".join(changed).upper() + "!",
             " ".join(item[:9]), None, "", " ".join(reversed(item))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item), 1), (8, None, 1), (9, "one two", 1), (None, "", 1)],
                                  "item_id long, text string, words int")
    found = decontamination.find_leaks(rows, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 7), (1, 7)}
    assert {r.doc_id for r in decontamination.drop_leaked(rows, bench).collect()} == {2, 3, 4, 5}
    assert decontamination.find_leaks(empty, bench).count() == 0
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0


def test_languages_are_told_apart(spark, docs, empty):
    # Made-up languages with syllables of their own.
    random = np.random.default_rng(5)
    make = lambda parts: " ".join("".join(random.choice(parts, 3)) for _ in range(40))
    parts = {"xx": ["ka", "to", "mi"], "yy": ["str", "üb", "eng"]}
    rows = [(i, make(parts[k]), k) for i, k in enumerate(["xx", "yy"] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_languages(table.where("doc_id < 80"))
    got = language_id.identify_languages(table.where("doc_id >= 80"), model).collect()
    assert all(r.lang_pred == r.lang and r.accepted and 0 < r.score <= 1 for r in got)
    odd = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {3, 4, 5, 13}
    assert language_id.identify_languages(empty, model).count() == 0
    assert language_id.keep_identified(docs, language_id.learn_languages(empty)).count() == 0


def test_texts_in_an_unlearned_language_are_rejected(spark):
    # Made-up languages with syllables of their own; "zz" is never learned.
    random = np.random.default_rng(6)
    parts = {"xx": ["ka", "to", "mi"], "yy": ["str", "üb", "eng"], "zz": ["lo", "fu", "ry", "ka"]}
    rows = [(i, " ".join("".join(random.choice(parts[k], 3)) for _ in range([40, 12][i % 2])), k)
            for i, k in enumerate(["xx", "xx", "yy", "yy", "zz", "zz"] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_languages(table.where("doc_id < 300 and lang <> 'zz'"))
    kept = {r.doc_id for r in language_id.keep_identified(table, model).collect()}
    assert not [i for i, _, k in rows if k == "zz" and i in kept]
    assert len([i for i, _, k in rows if k != "zz" and i not in kept]) <= 2


def test_pseudonyms_keep_format_and_links():
    key = b"test"
    # Invented personal data.
    text = ("Ann: ann.b2@mail.example.com, 4111111111111111, +1 (212) 555-0147, 10.20.30.40, 1999-12-31; "
            "again 4111111111111111 but not 2023-02-31 or 999.1.1.1")
    new, count = pseudonyms.pseudonymize(text, key)
    assert count == 6 and "again" in new and "2023-02-31" in new and "999.1.1.1" in new
    assert [re.sub(r"[0-9]", "9", re.sub("[a-z]", "x", t)) for t in (text, new)][0][:25] == re.sub(
        r"[0-9]", "9", re.sub("[a-z]", "x", new))[:25]
    cards = re.findall(r"\d{16}", new)
    assert cards[0] == cards[1] != "4111111111111111"
    assert int(cards[0][-1]) == pseudonyms._luhn(cards[0][:-1])
    for size in (1, 2, 10, 97, 1000):
        moved = [pseudonyms.permute(i, size, key, "k") for i in range(size)]
        assert sorted(moved) == list(range(size))
        assert [pseudonyms.permute(m, size, key, "k", backwards=True) for m in moved] == list(range(size))


def test_pseudonyms_leave_clean_texts_alone(docs, empty):
    got = {r.doc_id: r for r in pseudonyms.pseudonymize_documents(docs, "k").collect()}
    assert all(got[i].text == t and got[i].n_replaced == 0 for i, t in enumerate(TEXTS))
    assert pseudonyms.pseudonymize_documents(empty, "k").count() == 0


def test_main_text_leaves_furniture_out(spark):
    # An invented page with the usual furniture around its article.
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=x>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies, many of them.</div><div id=content><h1>A &amp; B</h1>"
            "<p>First  paragraph,\n with <b>bold</b> text, long enough to count.<p>Second&nbsp;one, too."
            "<ul><li>point</ul><form>Search</form></div><div class=sidebar>Other, things, here</div>"
            "<section class='comments'><p>I disagree, with everything, said here, at length.</section>"
            "<footer>Imprint</footer></body></html>")
    want = "A & B\nFirst paragraph, with bold text, long enough to count.\nSecond one, too.\npoint"
    assert extraction.main_text(page) == want
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>" * 3000 + "x"),
                                  (5, "u", "<nav>only</nav>"), (6, "u", "plain <b")],
                                 "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extraction.extract_pages(rows).collect()}
    assert got == {1: want, 2: "", 3: "", 4: "x", 5: "", 6: "plain <b"}
    assert extraction.extract_pages(rows.limit(0)).count() == 0


def test_main_text_spans_rows_and_short_sections():
    # Invented pages without an article element.
    long = "A long paragraph, with commas, that goes on, and on, for quite a while. " * 5
    rows = [long + "One.", "Two is short.", long + "Three.", "Four, " + long.strip()]
    row = "<div class=row><div class=col><p>{}</p></div></div>"
    menu = "<div><a href=a>Home</a> <a href=b>About us</a></div>"
    page = f"<body>{menu}<div class=content>{''.join(map(row.format, rows))}</div>{menu}</body>"
    assert extraction.main_text(page) == "\n".join(rows)
    page = f"<body>{menu}<div><section><p>{rows[0]}</section><section><h2>Note</h2>Brief.</section></div></body>"
    assert extraction.main_text(page) == f"{rows[0]}\nNote\nBrief."


def test_urls_follow_rules_then_learned_templates(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    urls = ["http://Example.com/en/1", "https://www.example.com/en/1?x", "http://a.com", None, "no address",
            "http://myexample.com/en/", "http://a.b.com/x#y"]
    bad = [f"http://site.org/bad/{i}" for i in range(60)] + [f"http://site.org/good/{i}" for i in range(60)]
    rows = spark.createDataFrame(list(enumerate(urls + bad)), "page_id long, url string")
    labels = spark.createDataFrame([(i, int("/bad/" in u)) for i, u in enumerate(urls + bad) if i % 2 and i > 6],
                                   "page_id long, bad int")
    got = {r.page_id: r for r in url_filter.filter_urls(rows, labels, rules).collect()}
    assert [(got[i].host, got[i].rule, got[i].verdict) for i in range(7)] == [
        ("example.com", "example.com/en/", "block"), ("www.example.com", "www.example.com/en/", "allow"),
        ("a.com", None, "allow"), ("", None, "allow"), ("", None, "allow"),
        ("myexample.com", "com/", "allow"), ("a.b.com", "com/", "allow")]
    assert all((got[i + 7].verdict == "block") == ("/bad/" in u) for i, u in enumerate(bad))
    assert url_filter.filter_urls(rows.limit(0), labels, rules).count() == 0


def test_branches_without_labels_follow_the_one_above(spark):
    urls = ([f"http://bad.org/a/x{i % 5}/p" for i in range(100)] + ["http://bad.org/new/page", "http://bad.org/a/y/q",
            "http://unknown.org/new/page"])
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, 1) for i in range(100)], "page_id long, bad int")
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(rows, labels, []).collect()}
    assert [got[i] for i in (0, 100, 101, 102)] == ["block", "block", "block", "allow"]


def test_templates_reach_every_segment(spark):
    urls = [f"http://deep.org/a/b/c/d/e/{kind}/page" for kind in ("bad", "good") for _ in range(40)]
    urls.append("http://deep.org/a/b/c/d/e/bad/unseen/page")
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "page_id long, bad int")
    got = {r.page_id: r for r in url_filter.filter_urls(rows, labels, []).collect()}
    assert all((got[i].verdict == "block") == ("/bad/" in u) for i, u in enumerate(urls))
    assert got[0].template == "deep.org/a/b/c/d/e/bad/page"
