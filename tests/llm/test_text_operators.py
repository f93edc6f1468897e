"""Page texts, dates and short benchmark items in less common forms; all texts are invented."""

import datetime as dt

import pytest

from colscope.llm.decontamination import find_leaks
from colscope.llm.extraction import main_text
from colscope.llm.pseudonyms import pseudonymize

PARAGRAPH = "A paragraph, with commas, that goes on for a while, as articles do."


@pytest.mark.parametrize("name", ["content has-sidebar", "no-sidebar", "header-fixed", "with-menu", "share-enabled", "menu"])
def test_names_that_mention_furniture_lose_no_text(name):
    body = f"<div class='{name}'><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div><div class='side-bar ad'>Buy this, now!</div>"
    assert main_text(f"<body>{body}</body>") == f"{PARAGRAPH}\n{PARAGRAPH}"
    assert main_text(f"<body><article>{body}</article></body>") == f"{PARAGRAPH}\n{PARAGRAPH}"


def test_an_advert_longer_than_the_article_goes():
    assert main_text(f"<body><div class=ad>{PARAGRAPH}</div><article><h1>Short.</h1></article></body>") == "Short."


def test_title_in_the_header_of_an_article_stays():
    page = f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>{PARAGRAPH}</p></article>"
    assert main_text(page) == f"Title\n{PARAGRAPH}"


def test_unmarked_advert_beside_the_text_goes():
    text = f"<h1>Title</h1><div class=text><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div>"
    page = f"<body><div><p>Buy this, now!</p></div>{text}<div><div>Cheap, cheap.</div></div></body>"
    assert main_text(page) == "\n".join(["Title"] + [PARAGRAPH] * 3)


def test_comments_longer_than_the_article_go():
    page = f"<div id=text><p>{PARAGRAPH}</p></div><div class=comment-list>{f'<p>{PARAGRAPH}</p>' * 9}</div>"
    assert main_text(page) == PARAGRAPH


def test_dates_in_both_orders_become_other_dates():
    days = [dt.date(1999, 1, 1) + dt.timedelta(i) for i in range(0, 4000, 7)]
    for form in ("%d/%m/%Y", "%m/%d/%Y", "%d-%m-%Y", "%m-%d-%Y", "%Y-%m-%d"):
        texts = {d.strftime(form) for d in days}
        new = {pseudonymize(t, b"key")[0] for t in texts}
        assert len(new) == len(texts) and len(new & texts) < 20
    both = {d.strftime(f) for d in days for f in ("%d/%m/%Y", "%m/%d/%Y")}
    assert len({pseudonymize(t, b"key")[0] for t in both}) == len(both)
    assert pseudonymize("31/12/1999", b"key")[0] != "31/12/1999" and pseudonymize("31/31/1999", b"key")[1] == 0


def test_any_replaced_word_of_a_short_item_is_found(spark):
    items, texts = [], []
    for n in range(5, 13):
        words = [f"word{n}x{i}" for i in range(n)]
        items.append((n, " ".join(words)))
        texts += [(100 * n + i, " ".join(["before", *words[:i], "other", *words[i + 1:], "after"])) for i in range(n)]
    docs = spark.createDataFrame(texts + [(1, "word5x0 word5x1 word5x2 and nothing else")], "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i // 100) for i, _ in texts}
