"""Main text of web pages by composite text density.

A page is parsed to a tree.  Every node's density is its characters per tag, raised where few of them belong to links
and lowered where many do.  Sums of the children's densities point to the element whose parts are dense: the article.
The lowest density on its path up to the body is the threshold that its ancestors' other parts would have to pass.
Names of elements and forms are only hints: what holds the article is not left out for its name.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from vitalframe.llm.text_batches import with_text_columns

#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that are never part of an article's text.
SKIPPED = {"script", "style", "noscript", "template", "head", "title", "nav", "footer", "aside", "button", "select",
           "textarea", "iframe", "object", "svg", "canvas", "dialog", "menu"}
#: Elements that run on within a line; all others begin and end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr", "img"}
#: Elements that an opening tag of their group ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
MARKS = (r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|"
         r"cookies?|consent|notice|popup|modal|newsletter|subscribe|share|sharing|social|related|recommended|comments?|"
         r"respond|disqus|replies|complementary|contentinfo)")
#: Words in a class, id or role that mark menus, adverts, notices, shares and comments.
MARKED = re.compile(rf"(?:^|[\s_-]){MARKS}(?:$|[\s_-])", re.I)
#: Whole names of such parts.  Others, like "has-sidebar" or "social-science", may belong to what surrounds an article.
NAMED = re.compile(
    rf"(?:^|\s){MARKS}(?:[_-]+(?:{MARKS}|area|bar|block|box|container|inner|items?|links?|list|message|posts?|section|"
    r"widget|wrap|wrapper|\d+))*(?:$|\s)", re.I)
#: Whole names of blocks of reader comments; unlike others they never surround an article by themselves.
COMMENTS = re.compile(
    r"(?:^|\s)(?!(?:has|no|with|without|show|hide|allow|can)[_-])[\w-]*(?:comment(?!ar|at)|disqus|replies|reviews)"
    r"(?![\w-]*[_-](?:open|closed|enabled|disabled|on|off)(?:$|\s))[\w-]*(?:$|\s)", re.I)
#: Elements of running text.
FLOW = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"}
#: Unlinked characters from which any other element counts as running text.
FLOW_CHARS = 200


class Node:
    """An element with the pieces of text and elements inside it."""

    __slots__ = ("tag", "parent", "parts", "skipped", "hint", "holds", "chars", "tags", "link_chars", "link_tags",
                 "density", "total")

    def __init__(self, tag: str, parent: Node | None, skipped: bool = False, hint: int = 0):
        self.tag, self.parent, self.skipped, self.hint = tag, parent, skipped, hint
        self.holds = False
        self.parts: list[str | Node] = []


class Tree(HTMLParser):
    """Builds the nodes of a page, closing what its markup leaves open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.now = Node("html", None)
        self.nodes = [self.root]
        self.hints: set[int] = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self._end("p", ("article", "section", "div", "td", "li", "blockquote", "main"))
        for other in ENDS.get(tag, ()):
            self._end(other, ("ul", "ol", "dl", "table", "select"))
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v) if attrs else ""
        plain = tag not in ("article", "main", "h1")
        hidden = plain and any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        out = self.now.skipped or tag in SKIPPED or hidden or (tag == "header" and not self._inside("article"))
        comments = bool(marks and not out and COMMENTS.search(marks))
        marked = comments or bool(marks and not out and MARKED.search(marks))
        hint = 0
        if not out and (comments and tag not in ("main", "h1") or plain and (marked or tag == "form")):
            hint = 3 if comments else 2 if marked and NAMED.search(marks) else 1
            self.hints.add(hint)
        node = Node(tag, self.now, out, hint)
        if not out and (tag == "main" or tag == "article" and not marked and not self._inside("article")):
            up = self.now
            while up and not up.holds:
                up.holds = True
                up = up.parent
        self.now.parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.now = node

    def _inside(self, tag: str) -> bool:
        node = self.now
        while node and node.tag != tag:
            node = node.parent
        return node is not None

    def _end(self, tag: str, stops: tuple[str, ...]) -> None:
        node = self.now
        while node.parent and node.tag != tag:
            if node.tag in stops:
                return
            node = node.parent
        if node.parent:
            self.now = node.parent

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        elif tag not in ("html", "body"):
            self._end(tag, ("td", "table") if tag in INLINE or tag == "p" else ())

    def handle_data(self, data: str) -> None:
        self.now.parts.append(data)


def leave_out_comments(nodes: list[Node]) -> None:
    """Skip blocks named as reader comments (hint 3), however long they are, unless the article can only be in them.

    That is so if the page's one article or main element lies inside, or if no other text does not belong to links.
    """
    chars, articles = dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0)
    for n in reversed(nodes):
        if not n.skipped and n.tag != "a":
            chars[n] += sum(len(p.strip()) for p in n.parts if isinstance(p, str))
            articles[n] += n.tag in ("article", "main") and n.hint != 3
            if n.parent:
                chars[n.parent] += chars[n]
                articles[n.parent] += articles[n]
    page = nodes[0]
    for n in nodes:
        if n.parent and n.parent.skipped:
            n.skipped = True
        elif n.hint == 3:
            n.skipped = not (articles[n] == articles[page] == 1 or chars[n] == chars[page])


def leave_out(nodes: list[Node], hint: int) -> None:
    """Skip the nodes with ``hint`` and all inside them, unless they surround the article.

    A node surrounds it if it holds an article or main element, or most of the page's unlinked text; one whose whole
    name (hint 2) says that it is something else has to hold both.
    """
    chars = dict.fromkeys(nodes, 0)
    for n in reversed(nodes):
        if not n.skipped and n.tag != "a":
            chars[n] += sum(len(p.strip()) for p in n.parts if isinstance(p, str))
            if n.parent:
                chars[n.parent] += chars[n]
    for n in nodes:
        if n.parent and n.parent.skipped:
            n.skipped = True
        elif n.hint == hint:
            signs = n.holds, chars[n] * 2 > chars[nodes[0]]
            n.skipped = n.skipped or not (all(signs) if hint == 2 else any(signs))


def weigh(nodes: list[Node]) -> None:
    """Composite density of every node, and the sum of its children's; ``nodes`` has parents before children."""
    for n in nodes:
        n.chars = n.tags = n.link_chars = n.link_tags = 0
        n.total = 0.0
    for n in reversed(nodes):
        if n.skipped:
            n.density = 0.0
            continue
        own = sum(len(p.strip()) for p in n.parts if isinstance(p, str))
        n.chars += own
        if n.tag == "a":
            n.link_chars, n.link_tags = n.chars, n.tags + 1
        if n.parent:
            up = n.parent
            up.chars += n.chars
            up.tags += n.tags + 1
            up.link_chars += n.link_chars
            up.link_tags += n.link_tags
    body = nodes[0]
    share = body.link_chars / max(1, body.chars)
    for n in reversed(nodes):
        if not n.skipped:
            tags, links, link_tags = max(1, n.tags), max(1, n.link_chars), max(1, n.link_tags)
            base = math.log(n.chars / max(1, n.chars - n.link_chars) * n.link_chars + share * n.chars + math.e)
            worth = n.chars / links * tags / link_tags
            n.density = n.chars / tags * math.log(worth) / math.log(base) if worth > 1 and base > 1 else 0.0
            if n.parent:
                n.parent.total += n.density


def blocks_of(node: Node) -> list[str]:
    """Texts of the blocks below ``node`` in page order, white space within each turned into single spaces."""
    blocks: list[str] = []
    line: list[str] = []

    def close() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    todo: list[str | Node | None] = [node]
    while todo:
        part = todo.pop()
        if part is None:
            close()
        elif isinstance(part, str):
            line.append(part)
        elif not part.skipped:
            if part.tag in INLINE:
                todo.extend(reversed(part.parts))
            else:
                close()
                todo.append(None)
                todo.extend(reversed(part.parts))
    close()
    return blocks


def lines_of(node: Node) -> list[list[str | Node]]:
    """The parts of ``node``: each block by itself, and what runs on within a line together."""
    lines: list[list[str | Node]] = [[]]
    for part in node.parts:
        if isinstance(part, str) or part.tag in INLINE:
            lines[-1].append(part)
        else:
            lines += [[part], []]
    return [x for x in lines if x]


def is_links(line: list[str | Node], threshold: float) -> bool:
    """Whether a line or block is sparser than ``threshold`` and mostly links."""
    inside = [p for p in line if isinstance(p, Node) and not p.skipped]
    chars = sum(p.chars for p in inside) + sum(len(p.strip()) for p in line if isinstance(p, str))
    return any(p.density < threshold for p in inside) and sum(p.link_chars for p in inside) * 2 > chars


def is_flow(line: list[str | Node]) -> bool:
    """Whether a line or block is a heading, a paragraph or as long as one."""
    return any(isinstance(p, Node) and not p.skipped and p.chars and (
        p.tag in FLOW or p.chars - p.link_chars >= FLOW_CHARS) for p in line)


def main_text(html: str) -> str:
    """The article of a page as one line; empty if the page has no text of its own."""
    tree = Tree()
    tree.feed(html)
    tree.close()
    nodes = tree.nodes
    for hint in sorted(tree.hints, reverse=True):
        if hint == 3:
            leave_out_comments(nodes)
        else:
            leave_out(nodes, hint)
    weigh(nodes)
    best = max((n for n in nodes if not n.skipped), key=lambda n: (n.total, n.chars))
    path, node = [best], best
    while node.parent:
        node = node.parent
        path.append(node)
    threshold = min(n.density for n in path)
    enclosed = any(n.tag in ("article", "main") for n in path)
    # An article's parts may lie beside each other: go up to the element that encloses them and leave out lists of
    # links.  Without such an element, go up while there are no links beside the path, or running text among them.
    while best.parent and best.tag not in ("article", "main"):
        up = best.parent
        lines = lines_of(up)
        kept = [x for x in lines if best in x or not is_links(x, threshold)]
        if not enclosed and len(kept) < len(lines) and not any(is_flow(x) for x in kept if best not in x):
            break
        up.parts = [p for x in kept for p in x]
        best = up
    return " ".join(blocks_of(best))


def with_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Replace a page's source by ``text``, its whole main text, and ``n_chars``, the text's code points.

    Null and empty pages, and pages of markup only, have an empty text.  Repeated rows give repeated results.
    """

    def start():
        def work(sources: list[str | None]) -> list[pa.Array]:
            texts = [main_text(s or "") for s in sources]
            return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]

        return work

    fields = [StructField("text", StringType()), StructField("n_chars", LongType())]
    return with_text_columns(pages, column, fields, start)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page."""
    return with_main_text(pages.select("page_id", "url", F.col("html"))).select("page_id", "url", "text", "n_chars")
