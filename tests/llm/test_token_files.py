"""Token files: exact round trips, and the same ids as encoding whole texts."""

import os
import zlib

import numpy as np
import pytest

from colscope.llm.token_files import Segment, _encoder, pack_segment, read_tokens, token_index, write_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Invented texts: nulls, blanks, odd white space, combining marks, a very long one.
TEXTS = ["Plain words, isn't it?", None, "", " \t\n", "á ́b é x y", "one  two\x0bthree\x85four",
         "<|endoftext|> stays <|endoftext|>text", "İSTANBUL ΟΔΟΣ ος", "x" * 3000, "many words here 12345 " * 4000, "\U0001F600 ok", "\0 nul a\x1cb \x1f. c\u2003d\xa0e"]


@pytest.mark.parametrize("top", [1, 2, 300, 49408, 2**32 - 1])
def test_any_ids_and_ranges_survive_packing(top):
    rng = np.random.default_rng(top)
    for n in (0, 1, 127, 128, 129, 5000):
        ids = rng.integers(0, top, n, dtype=np.uint64).astype(np.uint32)
        ids[:n // 50] = 2**32 - 1
        rng.shuffle(ids)
        segment = Segment(pack_segment(ids, np.array([n]), np.array([7]), np.array([1])))
        assert (segment.ids() == ids).all() and segment.n_ids == n
        for start, stop in np.sort(rng.integers(0, n + 1, (9, 2))):
            assert (segment.ids(start, stop) == ids[start:stop]).all()


def test_outliers_do_not_widen_a_block():
    ids = np.full(128, 1000, np.uint32)
    ids[5] = 2**31
    narrow = len(pack_segment(np.full(128, 1000, np.uint32), np.array([128]), np.array([1]), np.array([1])))
    assert len(pack_segment(ids, np.array([128]), np.array([1]), np.array([1]))) == narrow + 5


@pytest.mark.parametrize("by_word", [True, False])
def test_stored_ids_equal_those_of_whole_texts(spark, scratch, by_word):
    from tokenizers import Tokenizer
    encode = Tokenizer.from_file(VOCABULARY).encode
    rows = [(i * 3 % 11, t, "clash") for i, t in enumerate(TEXTS[:11])] + [(None, TEXTS[11], "clash"), (4, "repeated", "x"), (4, "repeated", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, shard string").repartition(3)
    write_tokens(docs, scratch, VOCABULARY, 2, by_word)
    found = token_index(spark, scratch).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    at = 0
    for r in found:
        assert r.start == at
        at += r.n_tokens
    want = sorted((str(i), zlib.crc32(np.array(encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes()))
                  for i, t, _ in rows)
    assert sorted((str(r.doc_id), r.ids_crc32) for r in found) == want


def test_tasks_of_one_process_share_the_words_they_encoded():
    from tokenizers import Tokenizer
    with open(VOCABULARY, encoding="utf-8") as file:
        vocabulary = file.read()
    words = [w for t in TEXTS[:11] if t for w in t.split()] + [f"é{i}'s" for i in range(600)]
    _encoder(vocabulary, 2, True)(words)
    encode = _encoder(vocabulary, 2, True)
    known = len(encode._places)
    ids, lengths = encode([" ".join(words), *words])
    assert len(encode._places) == known > 600
    want = [e.ids + [2] for e in Tokenizer.from_str(vocabulary).encode_batch([" ".join(words), *words], add_special_tokens=False)]
    assert lengths.tolist() == [len(part) for part in want] and ids.tolist() == sum(want, [])


def test_many_segments_and_an_empty_table(spark, scratch):
    docs = spark.range(900).selectExpr("id as doc_id", "repeat(concat('w', id, ' '), 2500) as text")
    write_tokens(docs, scratch, VOCABULARY, 2, True)
    stored = read_tokens(spark, scratch)
    assert stored.select("shard", "segment").distinct().count() > 1
    found = token_index(spark, scratch).orderBy("start").collect()
    assert [r.doc_id for r in found] == list(range(900))
    assert all(a.start + a.n_tokens == b.start for a, b in zip(found, found[1:]))
    write_tokens(docs.limit(0), scratch + "-empty", VOCABULARY, 2)
    assert token_index(spark, scratch + "-empty").count() == 0
