"""Main-text extraction from web pages by tree scoring.

The page becomes a tree of elements and text blocks. Each paragraph earns points
for its length and commas; its parent gets them in full, the grandparent half,
higher ancestors less. An element's points are discounted by the share of its
text that sits in links. The best element may be just one part of the article, so
the article is what encloses it: an article or main element, or one that also holds
the title or other good parts. Siblings of that element that score well too, or are
plain paragraphs with few links, belong to it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame

from tidemark.session import ship_package

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split())
#: Elements that never hold article text.
DROPPED = frozenset(
    "aside audio button canvas dialog footer form head iframe math menu nav noscript object script select "
    "style svg template textarea title video".split())
#: Words in a class or id that mark an element as page furniture.
FURNITURE = frozenset(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer login masthead menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promotion recommended related replies respond share sharing sidebar signup skip "
    "social sponsor sponsored subscribe subscription toolbar widget".split())
#: Those of them that tell what an element holds, whatever else its class says.
TELLING = frozenset(
    "ad ads adsbygoogle advert advertisement adverts comment comments consent cookie cookies disqus newsletter sponsor "
    "sponsored".split())
#: Words that turn such a name into one about the layout, as in "layout-with-sidebar".
LAYOUT = frozenset("free has layout no open with without".split())
#: Words that add nothing to such a name, as in "comment-list".
FILLER = frozenset("area bar block box buttons container form inner items links list posts section wrapper".split())
#: Elements whose id is often made from the text of a heading.
TEXTUAL = frozenset("h1 h2 h3 h4 h5 h6 p".split())
HEADINGS = TEXTUAL - {"p"}
#: Elements that may hold the whole article, whatever their class says.
WHOLE = frozenset("html body main article".split())
#: Elements that show that the form around them holds the page, not fields alone.
FRAMEWORK = frozenset("article main header nav footer h1".split())
#: An open element on the left ends where one of those on the right begins.
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
               "th": {"td", "th", "tr"}, "option": {"option"}}

MIN_PARAGRAPH = 25
#: How many elements up a paragraph gives points.
REACH = 40
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


#: What an element inside an article is when its name might be that of furniture: text, furniture if
#: it is mostly links, furniture also if the article has nothing after it or its name is not that
#: of its first heading, or a form, which is furniture unless the page lies in it.
KEPT, IF_LINKS, IF_LAST, IF_FIELDS = 0, 1, 2, 3


class _Node:
    """An element. What an ancestor decides is handed down, so that deep pages need no way up."""

    __slots__ = ("tag", "parent", "dropped", "doubt", "names", "heading", "frame", "last", "judged", "form", "in_link",
                 "own", "own_links", "chars", "link_chars", "points", "kept")

    def __init__(self, tag: str, parent: "_Node | None"):
        self.tag, self.parent = tag, parent
        self.doubt, self.names, self.heading = KEPT, frozenset(), None
        self.in_link = tag == "a" or (parent is not None and parent.in_link)
        self.dropped = parent is not None and parent.dropped
        #: The outermost article or main element around this one, and the outermost IF_LAST element.
        self.frame = parent and parent.frame or (self if tag in ("article", "main") else None)
        self.last = parent and parent.last
        #: The nearest element in doubt, and the nearest form.
        self.judged, self.form = parent and parent.judged, parent and parent.form
        self.own = self.own_links = self.chars = self.link_chars = 0
        self.points, self.kept = 0.0, False

    def doubted(self, doubt: int, names: frozenset[str]) -> None:
        self.doubt, self.names, self.judged = doubt, names, self
        if doubt == IF_LAST:
            self.last = self.last or self

    def ancestors(self) -> Iterator["_Node"]:
        node = self
        while node is not None:
            yield node
            node = node.parent

    def score(self) -> float:
        return self.points * (1 - self.link_chars / self.chars) if self.chars else 0.0


def _furniture_names(names: str | None) -> list[set[str]]:
    """The words of each name that sounds like page furniture."""
    found = [{w.lower() for w in _NAME_WORDS.findall(name)} for name in (names or "").split()]
    return [words for words in found if words & FURNITURE and not words & LAYOUT]


class _Page(HTMLParser):
    """Collects the text blocks of a page, each with the block element that holds it."""

    def __init__(self, by_name: bool, with_forms: bool):
        super().__init__(convert_charrefs=True)
        self.by_name, self.with_forms = by_name, with_forms
        self.top = self.here = _Node("", None)
        self.nodes = [self.top]
        self.open: Counter[str] = Counter()
        self.parts: list[str] = []
        self.link_chars = 0
        self.blocks: list[tuple[_Node, str]] = []
        self.doubtful: list[_Node] = []

    def _furniture(self, node: _Node, named: dict[str, str | None]) -> bool:
        """Whether an element is dropped at once."""
        tag, inside = node.tag, node.parent.frame is not None
        if tag in DROPPED:
            return tag != "form"
        if tag == "header":
            return not inside
        if "hidden" in named or "display:none" in (named.get("style") or "").replace(" ", "").lower():
            return True
        if not self.by_name or tag in WHOLE - {"article"}:
            return False
        labels = _furniture_names(f"{named.get('class') or ''} {named.get('role') or ''}")
        if any(not words - FURNITURE - FILLER for words in labels):
            return True
        if tag == "article":
            return False
        if tag not in TEXTUAL and any(words & TELLING for words in labels):
            return True
        return bool(labels or _furniture_names(named.get("id"))) and not inside

    def _doubt(self, tag: str, named: dict[str, str | None]) -> tuple[int, frozenset[str]]:
        """How an element inside an article is judged by its name once its text is known."""
        if tag == "form" and not self.with_forms:
            return IF_FIELDS, frozenset()
        if not self.by_name or tag in WHOLE or tag in TEXTUAL or tag == "header":
            return KEPT, frozenset()
        names = _furniture_names(f"{named.get('class') or ''} {named.get('id') or ''}")
        if not names:
            return KEPT, frozenset()
        whole = [words for words in names if not words - FURNITURE - FILLER]
        return (IF_LAST, frozenset(whole[0])) if whole else (IF_LINKS, frozenset())

    def _measure(self) -> None:
        """Adds up the characters inside each element."""
        for node in self.nodes:
            node.chars, node.link_chars = node.own, node.own_links
        for node in reversed(self.nodes[1:]):
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars

    def settle_doubts(self) -> None:
        """Takes out the elements in doubt that turn out to be furniture."""
        self._measure()
        if not self.doubtful:
            return
        ended: set[int] = set()
        for holder, _ in reversed(self.blocks):
            if holder.last and id(holder.frame) not in ended:
                holder.last.dropped = True
            elif holder.frame:
                ended.add(id(holder.frame))
        for node in self.doubtful:
            if node.doubt == IF_FIELDS:
                node.dropped = node.dropped or node.form is not None
            else:
                unlike = node.doubt == IF_LAST and node.names & TELLING and not node.names <= (node.heading or frozenset())
                node.dropped = node.dropped or bool(unlike) or 2 * node.link_chars > node.chars
        for node in self.nodes[1:]:
            node.dropped = node.dropped or node.parent.dropped
            if node.dropped:
                node.own = node.own_links = 0
        self.blocks = [(h, t) for h, t in self.blocks if not h.dropped]
        self._measure()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            holder = next(n for n in self.here.ancestors() if n.tag in BLOCKS or n.parent is None)
            self.blocks.append((holder, text))
            holder.own += len(text)
            holder.own_links += min(self.link_chars, len(text))
            judged = holder.judged if holder.tag in HEADINGS else None
            while judged and judged.heading is None:
                judged.heading = frozenset(w.lower() for w in _NAME_WORDS.findall(text))
                judged = judged.parent.judged
        self.parts, self.link_chars = [], 0

    def _leave(self, node: _Node) -> None:
        """Ends all open elements up to and including this one."""
        for left in self.here.ancestors():
            self.open[left.tag] -= 1
            if left is node:
                break
        self.here = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            for node in self.here.ancestors():
                if node.tag == "p" or tag in ENDS_BEFORE.get(node.tag, ()):
                    self._leave(node)
                    break
                if node.tag in BLOCKS:
                    break
        elif tag == "br":
            self.parts.append(" ")
        if tag not in VOID:
            named, node = dict(attrs), _Node(tag, self.here)
            self.nodes.append(node)
            self.open[tag] += 1
            self.here = node
            node.dropped = node.dropped or self._furniture(node, named)
            if not node.dropped and (named or tag == "form"):
                doubt, names = self._doubt(tag, named)
                if doubt:
                    node.doubted(doubt, names)
                    self.doubtful.append(node)
            if tag == "form":
                node.form = node
            elif tag in FRAMEWORK and node.form:
                node.form.form = None

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCKS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if not self.open[tag]:
            return
        for node in self.here.ancestors():
            if node.tag == tag and node.parent is not None:
                self._leave(node)
                return
            if node.tag in BLOCKS and tag not in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if not self.here.dropped:
            self.parts.append(data)
            if self.here.in_link:
                self.link_chars += len(data.strip())


def _points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) // 100, 3) if len(text) >= MIN_PARAGRAPH else 0.0


def _enclosing(best: _Node, scored: list[_Node], least: float) -> tuple[_Node, list[_Node]]:
    """The element that holds the whole article, and those that join its parts without being named for it."""
    whole = best
    for tag in ("article", "main"):
        framed = [n for n in best.ancestors() if n.tag == tag]
        if framed:
            whole = framed[-1]
            break
    joined: list[_Node] = []
    while whole.parent is not None and whole.tag != "main" and any(
            n.parent is whole.parent and n is not whole
            and (n.tag == "h1" or n.score() >= least or (n.tag == whole.tag == "section" and n.score() > 0)) for n in scored):
        whole = whole.parent
        joined.append(whole)
    return whole, joined


def _article(nodes: list[_Node], blocks: list[tuple[_Node, str]]) -> list[str]:
    """The blocks of the element around the best-scoring one, and those of the siblings that go with it."""
    seen: dict[int, _Node] = {}
    for holder, text in blocks:
        points = _points(text)
        above = holder.parent if holder.tag == "p" and holder.parent is not None else holder
        for depth, node in enumerate(islice(above.ancestors(), REACH)):
            seen[id(node)] = node
            node.points += points / (1 if depth == 0 else 2 if depth == 1 else 3 * depth)
    best = max(seen.values(), key=_Node.score)
    if best.score() <= 0:
        named = [n for n in seen.values() if n.tag in ("article", "main")]
        best = named[0] if named else best
    least = max(10.0, 0.2 * best.score())
    whole, joined = _enclosing(best, list(seen.values()), least)

    def belongs(child: _Node) -> bool:
        if child is whole or child.score() >= least:
            return True
        links = child.link_chars / child.chars if child.chars else 1.0
        return child.tag == "p" and child.chars > 80 and links < 0.25

    joined_ids = {id(n) for n in joined}
    for node in nodes:
        if node is whole or (whole.parent is not None and node.parent is whole.parent and belongs(node)):
            node.kept = True
        # Lists of links beside the parts of an article are no part of it.
        elif node.parent is not None and not (id(node.parent) in joined_ids and 2 * node.link_chars > node.chars):
            node.kept = node.parent.kept
    return [text for holder, text in blocks if holder.kept]


def _complete(html: str) -> str:
    """The page without a comment or tag that breaks off at its end."""
    comment = html.rfind("<!--")
    if comment >= 0 and html.find("-->", comment) < 0:
        html = html[:comment]
    tag = html.rfind("<")
    broken = tag >= 0 and html.find(">", tag) < 0 and (html[tag + 1:tag + 2].isalpha() or html[tag + 1:tag + 2] in ("/", "!"))
    return html[:tag] if broken else html


def main_text(html: str | None) -> str:
    """The article of one page: blocks in page order, joined by an empty line.

    Null, empty and text-free pages give an empty string. White space inside a
    block becomes one space. A page whose text all sits in forms is read again with
    them, and one whose text all sits in elements named like page furniture without
    looking at the names.
    """
    if not html:
        return ""
    html = _complete(html)
    for by_name, with_forms in ((True, False), (True, True), (False, True)):
        page = _Page(by_name, with_forms)
        page.feed(html)
        page.close()
        page.end_block()
        page.settle_doubts()
        if page.blocks:
            return "\n\n".join(_article(page.nodes, page.blocks))
    return ""


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page with its length in characters.

    One row per input row, in any number of repeats; null ids and urls stay null,
    and other columns are not read.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = batch["html"].map(main_text, na_action=None).astype(object)
            yield pd.DataFrame({id_col: batch["id"], url_col: batch["url"], "text": text,
                                "n_chars": text.map(len).astype("int64")})

    ship_package(pages.sparkSession)
    kind = pages.schema[id_col].dataType.simpleString()
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), pages[html_col].alias("html"))
    return rows.mapInPandas(run, f"`{id_col}` {kind}, `{url_col}` string, text string, n_chars long")
