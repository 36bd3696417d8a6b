"""The main text of web pages, by scoring the page's tree.

Every block of text passes points for its length and its commas to the elements
around it, fewer the further out they are and the more of the block is links.
The element with the most points is the article; neighbours that score well
beside it belong to it too, as do its headings and other text there that is not links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.batches import bound_batches, map_keyed

#: Elements that never hold article text.
DROPPED = frozenset("""script style noscript template title nav header footer aside button select option
    textarea input iframe object embed svg canvas audio video dialog menu""".split())
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line of text; all others begin and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby
    s samp small span strike strong sub sup time tt u var wbr img""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = frozenset("""address article aside blockquote details div dl fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul""".split())
#: Elements that end an open one of the same kind, unless one of these containers stands between.
ENDS_SAME = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"},
             "th": {"tr", "table"}, "option": {"select"}}
#: Words in class, id or role that hint at page furniture and readers' comments. Layouts and
#: topics use them too ("has-sidebar", "category-social"), so the text decides.
FURNITURE = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice notices pager pagination
    popup promo promoted related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget
    banner complementary contentinfo search""".split())
#: Names of whole sections of readers' comments, which can be longer than the article.
COMMENTS = frozenset("comment comments disqus disqus_thread replies".split())
#: Text in one piece that is longer than this counts as part of a paragraph.
_PROSE = 40

_SPACE = re.compile(r"\s+")
_NAME = re.compile(r"[a-z]+")


class _Node:
    __slots__ = ("tag", "parent", "outer", "children", "score", "linked", "chars", "doubtful", "comments", "prose", "titled")

    def __init__(self, tag: str, parent: _Node | None, doubtful: bool = False, comments: bool = False):
        self.tag, self.parent, self.children = tag, parent, []
        self.outer = parent.outer if parent and parent.tag in INLINE else parent  # the nearest block around it
        self.doubtful, self.comments, self.prose, self.titled = doubtful, comments, 0, False
        self.score, self.linked, self.chars = 0.0, 0, 0


class _Tree(HTMLParser):
    """Builds the tree of what may be article text; what never is, is skipped while parsing."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Node("root", None)
        self.skipping: list[str] = []
        self.opened: Counter[str] = Counter()  # open elements by tag
        self.doubts = False

    def _close(self, node: _Node) -> None:
        while self.at is not node.parent:
            self.opened[self.at.tag] -= 1
            self.at = self.at.parent

    def _implied_ends(self, tag: str) -> None:
        if tag in ENDS_PARAGRAPH and self.opened["p"]:
            node = self.at
            while node.parent and (node.tag in INLINE or node.tag == "p"):
                if node.tag == "p":
                    self._close(node)
                    return
                node = node.parent
        elif tag in ENDS_SAME and (self.opened[tag] or tag in ("dt", "dd")):
            node = self.at
            while node.parent and node.tag not in ENDS_SAME[tag]:
                if node.tag == tag or tag in ("dt", "dd") and node.tag in ("dt", "dd"):
                    self._close(node)
                    return
                node = node.parent

    def handle_starttag(self, tag, attrs):
        if self.skipping:
            if tag == self.skipping[0]:
                self.skipping.append(tag)
            return
        if tag in VOID:
            if tag in ("br", "hr"):
                self.at.children.append(None)
            return
        if tag == "head":  # its end tag may be missing, and all that it may hold is dropped or void
            return
        self._implied_ends(tag)
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        if hidden or tag in DROPPED and not (tag == "header" and self.opened["article"]):  # an article's own title
            self.at.children.append(None)
            self.skipping.append(tag)
            return
        doubtful = tag == "form" or bool(named) and tag not in ("html", "body") and not FURNITURE.isdisjoint(_NAME.findall(named))
        self.doubts |= doubtful
        node = _Node(tag, self.at, doubtful, doubtful and not COMMENTS.isdisjoint(named.split()))
        self.at.children.append(node)
        self.opened[tag] += 1
        self.at = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # a slash before > means nothing in HTML

    def handle_endtag(self, tag):
        if self.skipping:
            if tag == self.skipping[0]:
                self.skipping.pop()
            return
        if self.opened[tag]:
            node = self.at
            while node.tag != tag:
                node = node.parent
            self._close(node)

    def handle_data(self, data):
        if not self.skipping:
            self.at.children.append(data)


def _blocks(node: _Node) -> list[str]:
    """The texts of the blocks under ``node`` in page order, white space settled."""
    parts: list[str | None] = []
    stack: list = [node]
    while stack:
        item = stack.pop()
        if isinstance(item, _Node):
            edge = [] if item.tag in INLINE else [None]
            stack += [*edge, *reversed(item.children), *edge]
        else:
            parts.append(item)
    out, own = [], []
    for part in [*parts, None]:
        if part is not None:
            own.append(part)
        elif own:
            if text := _SPACE.sub(" ", "".join(own)).strip():
                out.append(text)
            own = []
    return out


def _in_order(root: _Node) -> list[_Node]:
    """All elements, parents before children."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack += [x for x in node.children if isinstance(x, _Node)]
    return order


def _drop_furniture(root: _Node) -> None:
    """Leave out comment sections, then forms and elements named like furniture, unless one
    holds most of the page's paragraph text and so is a frame around the article."""
    for comments in (True, False):
        order = _in_order(root)
        for node in order:
            node.prose, node.titled = 0, node.tag == "h1"
        for node in reversed(order):
            if node.tag == "a":
                node.prose = 0
            else:
                node.prose += sum(len(x) for x in node.children if isinstance(x, str) and len(x) > _PROSE and not x.isspace())
            if node.parent:
                node.parent.prose += node.prose
                node.parent.titled |= node.titled
        for node in order:
            node.children = [None if isinstance(x, _Node) and (
                x.comments and not x.titled if comments else x.doubtful and 2 * x.prose <= root.prose) else x
                for x in node.children]


def _score(root: _Node) -> list[_Node]:
    """Score every element; returns those with points."""
    order = _in_order(root)
    commas: dict[int, int] = {}
    for node in reversed(order):  # children before parents
        own = [x for x in node.children if isinstance(x, str) and not x.isspace()]
        node.chars += sum(map(len, own))
        commas[id(node)] = commas.get(id(node), 0) + sum(x.count(",") for x in own)
        if node.tag == "a":
            node.linked = node.chars
        if node.parent and node.tag in INLINE:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
            commas[id(node.parent)] = commas.get(id(node.parent), 0) + commas[id(node)]
    scored = {}
    for node in order:
        if node.tag in INLINE or not node.chars:
            continue
        points = (1 + commas[id(node)] + min(node.chars / 100, 3)) * (1 - node.linked / node.chars)
        above, share = node.outer or node, 1.0
        while above and share > 0.05:
            above.score += points * share
            scored[id(above)] = above
            share /= 2
            above = above.outer
    return list(scored.values())


def _has_text(item: _Node | str | None) -> bool:
    return bool(_blocks(item)) if isinstance(item, _Node) else bool(item and not item.isspace())


def _link_share(node: _Node) -> float:
    """The share of the text under ``node`` that is links."""
    chars = linked = 0
    stack: list = [(node, False)]
    while stack:
        item, inside = stack.pop()
        if isinstance(item, _Node):
            stack += [(x, inside or item.tag == "a") for x in item.children]
        elif item and not item.isspace():
            chars += len(item)
            linked += inside * len(item)
    return linked / max(chars, 1)


def _with_neighbours(best: _Node, keep: float) -> list[str]:
    """The blocks of ``best`` and of what belongs to it beside it: long text that is not
    mostly links, and headings and short text that stand before or between such blocks."""
    runs: list[_Node] = []  # the parent's blocks; text directly in it forms blocks too
    loose = None
    for item in best.parent.children:
        if isinstance(item, _Node) and item.tag not in INLINE:
            runs.append(item)
            loose = None
        elif item is None:
            loose = None
        else:
            if loose is None:
                runs.append(loose := _Node("p", best.parent))
            loose.children.append(item)
    kept, waiting = [], []
    for node in runs:
        blocks = _blocks(node)
        if node is best:
            sure = fits = True
        elif node.tag == "article" and any(x.tag in HEADINGS for x in _in_order(node)):  # a story of its own
            sure = fits = False
        elif not node.doubtful and node.score >= keep:
            sure = fits = True
        else:
            fits = not node.doubtful and (node.tag in HEADINGS or _link_share(node) < 0.25)
            sure = fits and node.tag not in HEADINGS and sum(map(len, blocks)) > 80
        if sure:
            kept += waiting + blocks
            waiting = []
        elif fits:
            waiting += blocks
    return kept


def main_text(html: str | None) -> str:
    """The article of one page as text; empty if the page has none."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    if tree.doubts:
        _drop_furniture(tree.root)
    scored = _score(tree.root)
    if not scored:
        return ""
    marked = [x for x in scored if x.tag in ("article", "main")]
    best = max(marked or scored, key=lambda x: x.score)
    if not marked:  # the rest of the article may stand beside a frame that holds nothing else
        while best.parent and not any(_has_text(x) for x in best.parent.children if x is not best):
            best = best.parent
    if best.parent is None:
        return " ".join(_blocks(best))
    return " ".join(_with_neighbours(best, max(10.0, 0.2 * best.score)))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page.

    Null, empty and article-less pages give an empty text. Pages are parsed one
    by one without a shuffle; repeated rows each get their result, and other
    columns are ignored.
    """
    bound_batches(pages.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(x) for x in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(x) for x in texts]})

    chosen = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return map_keyed(chosen, "page_id", run, "url string, text string, n_chars long")
