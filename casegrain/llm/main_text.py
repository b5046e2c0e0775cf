"""Main text of a web page by scoring its element tree.

Every paragraph earns points for its length and its commas and passes them to its parent and, halved,
to its grandparent. A container's points are discounted by the share of its text that lies in links.
The best container is kept with those siblings that look like parts of the same article. If an article
element stands around it, that element is kept whole instead.

Names such as "sidebar" mark parts that don't belong to the article, unless such a part holds the article and
most of the page's text: then it is a wrapper around everything.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrain.llm.text import free_name
from casegrain.session import ship_package

#: Elements whose whole content is no article text.
DROPPED = frozenset("""nav header footer aside script style noscript template iframe object svg canvas
    button select textarea input dialog menu head audio video map""".split())
#: Elements that hold raw text up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure
    h1 h2 h3 h4 h5 h6 hgroup hr html li main ol p pre section summary table tbody tfoot thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks that end an open paragraph.
SAME = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Names (classes, ids, roles) of menus, adverts, notices and side columns: these words alone or joined to
#: others by hyphens. What a page is said to have or lack is no name of a part.
UNWANTED = re.compile(r"""(?:^|\s)(?!(?:with|has|have|no|without|is|show|hide)[_-])(?:[^\s_-]+[_-]+)*(?:ads?|adverts?|advertisement|advertising|banner|sponsor(?:ed)?|promo(?:tion)?|
    nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|aside|widget|related|recommended|share|sharing|social|
    cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|subscribe|signup|
    login|search|masthead|header|footer|copyright|pagination|pager|complementary|contentinfo)(?=$|[\s_-])""", re.I | re.X)
#: Names of reader comments, which go however long they are.
COMMENTS = re.compile(r"(?:^|\s)(?!(?:with|has|have|no|without|is|show|hide)[_-])(?:[^\s_-]+[_-]+)*(?:comments?|commentlist|disqus|replies|reply|respond)(?=$|[\s_-])", re.I)
MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*)(?:>|$)", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=\s|=|/|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)


class Node:
    """An element: its place in the tree, its text so far, and its points.

    ``dropped`` parts don't count; ``doubtful`` ones only if they hold most of the text.
    """

    __slots__ = ("tag", "parent", "parts", "dropped", "doubtful", "points", "size", "linked")

    def __init__(self, tag: str, parent: Node | None, dropped: bool, doubtful: bool = False):
        self.tag, self.parent, self.dropped, self.doubtful = tag, parent, dropped, doubtful
        self.parts: list[str | Node] = []
        self.points, self.size, self.linked = 0.0, 0, 0


def parse(html: str) -> Node:
    """The element tree of ``html``; open paragraphs, items and cells end where the next one begins."""
    root = node = Node("html", None, False)
    at, end = 0, len(html)
    while at < end:
        found = MARKUP.search(html, at)
        if text := html[at:found.start() if found else end]:
            node.parts.append(unescape(text))
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            up = node
            while up and up.tag != tag:
                up = up.parent
            if up and up.parent:
                node = up.parent
            continue
        if tag in BLOCKS or tag in SAME:
            closing = SAME.get(tag, ("p",))
            up = node
            while up.parent and up.tag not in closing and (up.tag not in BLOCKS or up.tag == "p"):
                up = up.parent
            if up.parent and up.tag in closing:
                node = up.parent
        attributes = found[3]
        names = " ".join(n.strip("\"'") for n in NAMES.findall(attributes)) if "=" in attributes and tag not in HEADINGS else ""
        named = names and tag not in ("html", "body")
        child = Node(tag, node, bool(tag in DROPPED or named and COMMENTS.search(names) or attributes and HIDDEN.search(attributes)),
                     bool(tag == "form" or named and UNWANTED.search(names)))
        node.parts.append(child)
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            child.dropped = True
            at = close.end() if close else end
        elif tag not in VOID and not attributes.endswith("/"):
            node = child
    return root


def _settle_doubts(root: Node) -> None:
    """Drop doubtful elements, but for those that hold most of the text and the largest article, if there is one."""
    order = [root]
    for node in order:
        order.extend(p for p in node.parts if isinstance(p, Node) and not p.dropped)
    sizes: dict[int, int] = {}
    for node in reversed(order):
        sizes[id(node)] = sum(len(p.strip()) if isinstance(p, str) else sizes.get(id(p), 0) for p in node.parts)
    inside = max((n for n in order if n.tag in ("article", "main")), key=lambda n: sizes[id(n)], default=None)
    around = {id(inside)}
    while inside:
        inside = inside.parent
        around.add(id(inside))
    for node in order:
        wrapper = 2 * sizes[id(node)] > sizes[id(root)] and (len(around) == 1 or id(node) in around)
        node.dropped = node.dropped or node.doubtful and not wrapper


def _measure(node: Node, in_link: bool) -> None:
    """Text lengths, and the points that paragraphs pass up."""
    stack = [(node, in_link, False)]
    while stack:
        node, in_link, done = stack.pop()
        if node.dropped:
            continue
        if not done:
            stack.append((node, in_link, True))
            below = in_link or node.tag == "a"
            stack.extend((p, below, False) for p in node.parts if isinstance(p, Node))
            continue
        own = "".join(p for p in node.parts if isinstance(p, str))
        size = len(" ".join(own.split()))
        node.size += size
        node.linked += size if in_link or node.tag == "a" else 0
        if node.parent:
            node.parent.size += node.size
            node.parent.linked += node.linked
        if node.tag in ("p", "pre", "blockquote", "td", "li") or (size > 80 and node.tag in BLOCKS):
            earned = 1 + own.count(",") + min(node.size / 100, 3)
            earned *= 1 - node.linked / node.size if node.size else 0
            up, share = node.parent or node, 1.0
            for _ in range(2):
                up.points += earned * share
                if not up.parent:
                    break
                up, share = up.parent, share / 2


def _score(node: Node) -> float:
    """Points of a container after the discount for links; semantic article elements get a bonus."""
    return (node.points + (25 if node.tag in ("article", "main") else 0)) * (1 - node.linked / node.size if node.size else 0)


def _blocks(top: Node, blocks: list[str]) -> None:
    """Append the text blocks under ``top`` in page order."""
    line: list[str] = []

    def close() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    stack: list[str | Node | None] = [top]
    while stack:
        part = stack.pop()
        if part is None:
            close()
        elif isinstance(part, str):
            line.append(part)
        elif not part.dropped:
            if part.tag in ("br", "td", "th"):
                line.append(" ")
            if part.tag in BLOCKS:
                close()
                stack.append(None)
            stack.extend(reversed(part.parts))
    close()


def extract(html: str) -> str:
    """The article's blocks, joined by an empty line; empty if the page has no text."""
    root = parse(html)
    _settle_doubts(root)
    _measure(root, False)
    best, every = root, [root]
    for node in every:
        every.extend(p for p in node.parts if isinstance(p, Node) and not p.dropped)
        if node.tag in BLOCKS and node.tag != "p" and _score(node) > _score(best):
            best = node
    least, around = max(10.0, _score(best) / 5), best
    while around and around.tag not in ("article", "main"):
        around = around.parent
    best = around or best
    kept = [best]
    if best.parent:
        title = lambda n: n.tag == "h1" and n.size > 0
        alike = lambda n: not around and (n.tag == best.tag and _score(n) >= least or n.tag == "p" and n.size > 80 and n.linked < n.size / 4)
        kept = [n for n in best.parent.parts if isinstance(n, Node) and not n.dropped and (n is best or title(n) or alike(n))]
    blocks: list[str] = []
    for node in kept:
        _blocks(node, blocks)
    return "\n\n".join(blocks)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> tuple[DataFrame, str]:
    """``pages`` with each page's main text in place of its HTML, and the text column's name.

    A null or empty page, or one that holds nothing but menus and the like, has an empty text.
    """
    ship_package(pages.sparkSession)
    rest = pages.drop(html_col)
    name = free_name(rest, "text")
    place = pages.columns.index(html_col)

    def work(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            texts = pa.array([extract(h.as_py() or "") for h in batch.column(place)], pa.string())
            others = [k for k in range(batch.num_columns) if k != place]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in others), texts],
                                             names=[*(batch.schema.names[k] for k in others), name])

    return pages.mapInArrow(work, rest.withColumn(name, F.lit("")).schema), name
