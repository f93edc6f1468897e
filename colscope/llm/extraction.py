"""The main text of web pages, found by what the containers of a page hold.

Every paragraph gives points for its length and commas to all containers around
it, discounted by how much of it is links. If the lowest container with most of
the points lies in an article element, that element is the text. Otherwise that
container is, with headings and paragraphs beside it and with containers that are of
its kind, such as rows and sections, or have a fair share of points. Furniture and
links are left out; a container is only taken for furniture if its whole name says so.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<data>.*?)\]\]>|<[!?][^>]*>"""
    r"""|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attrs>(?:[^"'>]|"[^"]*"|'[^']*')*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

#: Elements whose content is never text of the page.
RAW = {"script", "style", "template", "noscript", "iframe", "textarea", "title", "svg", "object"}
#: Elements that hold page furniture or controls.
FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
#: Elements that start a new block of text.
BLOCKS = FURNITURE | {
    "html", "body", "article", "section", "main", "div", "p", "h1", "h2", "h3", "h4", "h5", "h6",
    "ul", "ol", "li", "dl", "dt", "dd", "table", "thead", "tbody", "tfoot", "tr", "td", "th",
    "caption", "blockquote", "pre", "figure", "figcaption", "address", "details", "summary", "hr",
    "fieldset", "center"}
#: These end when another block starts or, for list and table parts, the next of their kind.
LEAVES = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
VOID = {"hr"}
#: Words for furniture, adverts and notices in class, id or role.
_UNWANTED = re.compile(
    r"ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|menu|nav\w*|breadcrumbs?|footer|header|masthead|"
    r"cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|signup|social|share|sharing|related|"
    r"widgets?|toolbar|pagination|complementary|contentinfo|search")
#: Words for reader comments, which may well be longer than the article.
_COMMENTS = re.compile(r"comments?|disqus|respond")
#: Words that only say which or where; any other word changes what a name means, as in "has-sidebar".
_PLAIN = re.compile(
    r"site|page|main|top|bottom|left|right|primary|secondary|global|user|list|items?|links?|posts?|articles?|"
    r"section|area|box|bar|block|slot|wrap|wrapper|container|inner|outer|form|buttons?|icons?|side|\d+")
#: Containers that say nothing about what they hold.
_GENERIC = {"div", "center", "table", "tbody", "tr", "td"}


@dataclass
class _Node:
    tag: str
    parent: _Node | None
    dropped: bool
    marked: bool = False  # named like furniture
    name: str = ""
    in_article: bool = False
    holds_article: bool = False
    points: float = 0.0
    children: list = field(default_factory=list)  # nodes and texts in page order


def _named(value: str) -> tuple[bool, bool]:
    """Whether one of the names is that of furniture, and of comments."""
    furniture = comments = False
    for name in value.split():
        words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+|\d+", name)]
        words = ["sidebar" if w == "side" and "bar" in words else w for w in words]
        kinds = [(bool(_UNWANTED.fullmatch(w)), bool(_COMMENTS.fullmatch(w))) for w in words]
        if all(any(kind) or _PLAIN.fullmatch(w) for w, kind in zip(words, kinds)):
            furniture |= any(kind[0] for kind in kinds)
            comments |= any(kind[1] for kind in kinds)
    return furniture, comments


def _open(tag: str, attrs: str, parent: _Node) -> _Node:
    """A new block with what its tag and attributes say about it."""
    node = _Node(tag, parent, parent.dropped, in_article=parent.in_article or tag in ("article", "main"))
    # The header of an article holds its title.
    node.dropped |= tag in FURNITURE and not (tag == "header" and parent.in_article)
    if not attrs or tag in ("html", "body", "article", "main"):
        return node
    for name, value in _ATTRIBUTE.findall(attrs):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id", "role"):
            furniture, comments = _named(value)
            node.marked |= furniture
            node.dropped |= comments
            node.name = value if name == "class" else node.name
        elif name == "hidden" or name == "aria-hidden" and value == "true" or (
                name == "style" and re.search(r"display\s*:\s*none", value)):
            node.dropped = True
    return node


def _parse(page: str) -> _Node:
    """The page's blocks as a tree; inline markup leaves only its text."""
    root = node = _Node("", None, False)
    words: list[str] = []
    links = [0, 0]  # open links, characters of link text in the current block

    def close_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            node.children.append((text, min(links[1], len(text))))
        links[1] = 0

    def add(text: str) -> None:
        words.append(text)
        if links[0]:
            links[1] += len(text.strip())

    at = 0
    while at < len(page):
        found = _MARKUP.search(page, at)
        if found is None:
            add(page[at:])
            break
        add(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if found["data"]:
            add(html.escape(found["data"]))
        elif not tag:
            continue
        elif tag in RAW:
            if not found["end"] and not found["attrs"].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif tag == "a":
            links[0] = 0 if found["end"] else 1
        elif tag == "br":
            add(" ")
        elif tag in BLOCKS:
            close_block()
            links[0] = 0
            if found["end"]:
                top = node
                while top is not root and top.tag != tag:
                    top = top.parent
                node = top.parent if top is not root else node
            elif tag not in VOID:
                while node.tag in LEAVES or (node.tag == tag and tag in ("li", "td", "th", "tr", "dt", "dd")):
                    node = node.parent
                child = _open(tag, found["attrs"], node)
                node.children.append(child)
                node = child
    close_block()
    return root


def _weigh(root: _Node) -> None:
    """Give every node the points that it holds at any depth, and drop furniture.

    A container with most of the points is no furniture, whatever its name, but if
    the page has an article element, it must lie in the container or around it.
    """
    order = [root]
    for node in order:
        order += [c for c in node.children if isinstance(c, _Node) and not c.dropped]
    for node in reversed(order):
        for text, linked in (c for c in node.children if isinstance(c, tuple)):
            node.points += (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        node.holds_article |= node.tag in ("article", "main") and node.points > 0
        if node.parent:
            node.parent.points += node.points
            node.parent.holds_article |= node.holds_article
    total = root.points
    for node in order:
        text = node.points > total / 2 and (node.in_article or node.holds_article or not root.holds_article)
        if node.marked and not text and not node.dropped:
            node.dropped, above = True, node.parent
            while above:
                above.points -= node.points
                above = above.parent
        elif node.parent and node.parent.dropped:
            node.dropped = True


def _best(root: _Node) -> _Node:
    """The lowest container with most of the points."""
    node = root
    while True:
        inner = next((c for c in node.children if isinstance(c, _Node) and not c.dropped
                      and c.tag not in LEAVES and c.points > root.points / 2), None)
        if inner is None:
            return node
        node = inner


def _drop_strangers(best: _Node) -> None:
    """Drop containers beside the best one, or beside those around it, unless they are
    of the same kind or have a fair share of points."""
    node = best
    while node.parent:
        for other in node.parent.children:
            if isinstance(other, _Node) and other is not node and (other.tag in _GENERIC or other.tag == "section"):
                kin = (other.tag, other.name) == (node.tag, node.name) and (node.name or node.tag not in _GENERIC)
                other.dropped |= not kin and other.points < best.points / 4
        node = node.parent


def _texts(node: _Node) -> Iterator[tuple[str, int]]:
    stack = [node]
    while stack:
        item = stack.pop()
        if isinstance(item, tuple):
            yield item
        elif not item.dropped:
            stack += reversed(item.children)


def main_text(page: str | None) -> str:
    """The article of a page, one block a line; empty if there is none."""
    if not page:
        return ""
    root = _parse(page)
    _weigh(root)
    # An article element around most of the text says where the text ends.
    best = outer = _best(root)
    while outer and outer.tag not in ("article", "main"):
        outer = outer.parent
    if outer:
        return "\n".join(text for text, _ in _texts(outer))
    _drop_strangers(best)
    return "\n".join(text for text, linked in _texts(root) if linked <= len(text) / 2)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page of ``page_id, url, html``.

    Null and empty pages, and pages that hold only furniture, give an empty
    text. Broken markup is read as browsers do: open elements end with their
    parents. Other columns are ignored; repeated rows stay repeated.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    return (pages.select("page_id", "url", extract(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
