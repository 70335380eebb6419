"""Main text of web pages by composite text density.

A page's block elements form a tree. Each node has a density: characters per tag, raised for
plain text and lowered for link text. The subtree whose children have the largest sum of
densities is the heart of the main text. If it lies in an article element, that is the main text.
Otherwise parts around it and inside it belong to it if they are as dense as the thinnest node
between it and the body. Paragraphs, parts with several of them and the headings of what stays
belong to it too; parts that are mostly links never do.

Menus, adverts, forms and other parts that their element, role or class names as such never
count. A name alone does not drop an element that holds the page's only article or most of its
text, nor headings and paragraphs. Of an article's own header, the headings count.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import e, log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_DROPPED = set(
    "aside audio button canvas datalist dialog embed footer form head iframe input map menu nav noscript object "
    "script select style svg template textarea title video".split()
)
_DROPPED_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# Class and id names made of these words mark parts beside the article: "sidebar", not "has-sidebar".
_DROPPED_NAMES = set(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "menu nav navbar navigation newsletter notice notices popup promo promoted related share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Words that such names may hold besides.
_NEUTRAL_WORDS = set(
    "area bar block bottom box buttons container inner left links list message popup post posts right section slot top unit wrap wrapper".split()
)
_COMMENT_NAMES = {"comment", "comments", "disqus"}
_DROPPED_WHOLE_NAMES = set("footer header masthead page-footer page-header site-footer site-header".split())
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE = {"p", "blockquote", "pre", "figure"}
_KEPT = {"html", "body", "main", "article", "p", *_HEADINGS}
_COUNTS = ("chars", "link_chars", "head_chars", "tags", "link_tags", "paragraphs")
# Elements that end by the start of another one.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_HEAD_PARTS = set("base basefont bgsound head link meta noframes noscript script style template title".split())
_LIST_LIKE = {"ul", "ol", "dl", "table"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _names_extra(name: str) -> bool:
    """Whether a class or id name marks a part beside the article."""
    words = {word.lower() for word in _NAME_WORD.findall(name)}
    return name.lower() in _DROPPED_WHOLE_NAMES or bool(words & _DROPPED_NAMES) and words <= _DROPPED_NAMES | _NEUTRAL_WORDS


class _Node:
    __slots__ = ("tag", "parent", "children", "first", "last", *_COUNTS, "density", "extra")

    def __init__(self, tag: str, parent: _Node | None, first: int):
        self.tag, self.parent, self.first, self.last = tag, parent, first, first
        self.children: list[_Node] = []
        self.chars = self.link_chars = self.head_chars = self.link_tags = 0
        self.tags, self.paragraphs = 1, int(tag in _PROSE)
        self.density = 0.0
        self.extra: set[str] = set()  # names that mark it as a part beside the article

    def add(self, other: _Node, times: int = 1) -> None:
        for count in _COUNTS:
            setattr(self, count, getattr(self, count) + times * getattr(other, count))

    def remove(self, child: _Node, page: _Page) -> None:
        """Take ``child`` out of the tree, with its blocks."""
        self.children.remove(child)
        page.blocks[child.first : child.last] = [[] for _ in range(child.first, child.last)]
        above: _Node | None = self
        while above:
            above.add(child, -1)
            above = above.parent


class _Page(HTMLParser):
    """Blocks of text in page order, and the tree of block elements over them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[list[str]] = [[]]
        self.block_links = [0]  # characters of link text in each block
        self.root = self.node = _Node("html", None, 0)
        self.open: list[tuple[str, bool]] = []  # tag, and whether it made a node
        self.dropped_at: int | None = None  # depth of the element that hides what follows
        self.links = self.headers = self.headings = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def _hides(self, tag: str, attributes: dict[str, str | None]) -> bool:
        if tag in _DROPPED or tag == "header" and not any(name == "article" for name, _ in self.open):
            return True
        hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true" or attributes.get("role") in _DROPPED_ROLES
        return hidden and tag not in ("html", "body", "main", "article")

    def _new_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])
            self.block_links.append(0)

    def _end_before(self, depth: int) -> None:
        """Close open elements from the innermost up to the one at ``depth``."""
        while len(self.open) > depth:
            tag, made_node = self.open.pop()
            if self.dropped_at is not None:
                if len(self.open) == self.dropped_at:
                    self.dropped_at = None
                continue
            self.links -= tag == "a"
            self.headers -= tag == "header"
            self.headings -= tag in _HEADINGS
            if made_node:
                node, self.node = self.node, self.node.parent
                self._new_block()
                node.last = len(self.blocks) - 1
                self.node.add(node)

    def _end_open(self, tags: set[str], stops: set[str]) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in tags:
                self._end_before(depth)
            elif self.open[depth][0] in stops:
                return

    def _end_head(self, anywhere: bool) -> None:
        """End an open head whose end tag was left out; only ``anywhere`` reaches through its open parts."""
        if self.dropped_at is not None and self.open[self.dropped_at][0] == "head" and (anywhere or self.open[-1][0] == "head"):
            self._end_before(self.dropped_at)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        inline = tag in _INLINE
        if tag not in _HEAD_PARTS:
            self._end_head(tag == "body")
        if not inline:
            if tag in _ENDED_BY:
                self._end_open(_ENDED_BY[tag], _LIST_LIKE)
            for depth in range(len(self.open) - 1, -1, -1):  # a block ends an open paragraph
                if self.open[depth][0] == "p":
                    self._end_before(depth)
                    break
                if self.open[depth][0] not in _INLINE:
                    break
        if self.dropped_at is None:
            if tag in _VOID:
                self.node.tags += 1
                if not inline:
                    self._new_block()
                elif self.blocks[-1]:
                    self.blocks[-1].append(" ")
                return
            attributes = dict(attrs)
            names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split() if tag not in _KEPT else []
            extra = {name.lower() for name in names if _names_extra(name)}
            if self._hides(tag, attributes) or inline and extra:
                self.dropped_at = len(self.open)
                if not inline:
                    self._new_block()
            elif inline:
                self.node.tags += 1
                self.links += tag == "a"
                self.node.link_tags += tag == "a"
            elif tag not in ("html", "body"):
                self._new_block()
                child = _Node(tag, self.node, len(self.blocks) - 1)
                child.extra = extra
                self.node.children.append(child)
                self.node = child
                self.open.append((tag, True))
                self.headers += tag == "header"
                self.headings += tag in _HEADINGS
                return
        if tag not in _VOID:
            self.open.append((tag, False))

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self._end_before(depth)
                return
            if tag in _INLINE and self.open[depth][0] not in _INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._end_head(False)
        if self.dropped_at is None and (self.headings or not self.headers):
            self.blocks[-1].append(data)
            size = len(data) if not data.isspace() else 0
            self.node.chars += size
            self.node.head_chars += size if self.headings else 0
            # A linked title is still a title.
            linked = size if self.links > 0 and self.node.tag not in ("h1", "h2") else 0
            self.node.link_chars += linked
            self.block_links[-1] += linked

    def nodes(self) -> list[_Node]:
        """All nodes, parents before their children."""
        found = [self.root]
        for node in found:
            found.extend(node.children)
        return found


def _drop_extras(page: _Page) -> None:
    """Take parts that their names mark as extra out of the tree, with their blocks."""
    page.root.last = len(page.blocks)
    nodes = page.nodes()
    articles = [n for n in nodes if n.tag == "main"] or [n for n in nodes if n.tag == "article"]
    article = articles[0] if len(articles) == 1 else None
    holders, node = set(), article
    while node:
        holders.add(id(node))
        node = node.parent
    # With a single article, only what it holds can be most of the text.
    whole = article or page.root
    plain = whole.chars - whole.link_chars
    left = [page.root]
    for node in left:
        for child in list(node.children):
            comments = any(_COMMENT_NAMES & set(_NAME_WORD.findall(name)) for name in child.extra)
            most = child.chars - child.link_chars > plain * (0.9 if comments else 0.5)
            inside = whole.first <= child.first and child.last <= whole.last
            if not child.extra or most and inside or id(child) in holders and not comments:
                left.append(child)
                continue
            node.remove(child, page)


def _density(node: _Node, link_share: float) -> float:
    if not node.chars:
        return 0.0
    links, plain = max(node.link_chars, 1), max(node.chars - node.link_chars, 1)
    base = log(node.chars / plain * links + link_share * node.chars + e)
    return max(0.0, node.chars / node.tags * log(max(node.chars / links * node.tags / max(node.link_tags, 1), 1)) / log(base))


def _measure(nodes: list[_Node]) -> dict[int, float]:
    """Set all densities; returns each node's sum of its children's, or its own if it has none."""
    link_share = nodes[0].link_chars / max(nodes[0].chars, 1)
    for node in nodes:
        node.density = _density(node, link_share)
    return {id(n): sum(c.density for c in n.children) if n.children else n.density for n in nodes}


def _drop_thin_parts(page: _Page, heart: _Node) -> None:
    """Take parts out of ``heart`` and out of all that holds it if they are mostly links or too thin.

    The bound is the least density between ``heart`` and the body. It rises as parts go, so
    this is repeated until all that are left are dense enough.
    """
    path = [heart]
    while path[-1].parent:
        path.append(path[-1].parent)
    on_path = set(map(id, path))
    for node in path:
        for child in list(node.children):
            if id(child) not in on_path and 2 * child.link_chars > child.chars:
                node.remove(child, page)
    removed = True
    while removed:
        removed = False
        _measure(page.nodes())
        least = min(node.density for node in path)
        for node in path:
            sizes: dict[str, int] = {}
            for child in node.children:
                sizes[child.tag] = sizes.get(child.tag, 0) + child.chars
            # Where most of the heart stands in elements of one kind, these are its paragraphs.
            prose = _PROSE | {tag for tag, size in sizes.items() if 2 * size > sum(sizes.values()) and node is heart}
            headed = False  # whether the part that follows stays
            for child in reversed(list(node.children)):
                if child.head_chars == child.chars > 0:
                    stays = headed
                else:
                    stays = headed = id(child) in on_path or child.tag in prose or child.paragraphs > 1 or child.density >= least
                if not stays:
                    node.remove(child, page)
                    removed = True


def main_text(html: str | None) -> str:
    """The page's main text: its blocks joined by line breaks; empty if there is none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page._end_before(0)
    _drop_extras(page)
    nodes = page.nodes()
    total = _measure(nodes)
    heart = article = max(nodes, key=lambda n: total[id(n)])
    while article and article.tag != "article":
        article = article.parent
    if article:
        kept = range(article.first, max(article.last, article.first + 1))
    else:
        _drop_thin_parts(page, heart)
        kept = [i for i, parts in enumerate(page.blocks) if 2 * page.block_links[i] <= sum(len(part) for part in parts if not part.isspace())]
    texts = [" ".join("".join(page.blocks[i]).split()) for i in kept]
    return "\n".join(filter(None, texts))


def extract_text(html: Column) -> Column:
    """The main text of a column of pages; a null page gives an empty text."""

    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return of(html)


def page_texts(pages: DataFrame, html: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text``, ``n_chars`` (code points) for every row of ``pages``.

    Works on whole pages, however long; unclosed and misplaced tags are read as browsers do in
    the common cases. Repeated rows come back repeated, and further columns are ignored.
    """
    texts = pages.select("page_id", "url", extract_text(F.col(html)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
