"""Visible text of web pages, laid out as a browser without styles would show it."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# elements without content, elements that are never shown, and elements that stand on lines of their own
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head title script style template noscript iframe object svg annotation annotation-xml mphantom datalist select audio video canvas".split())
BLOCK = set("html body address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table ul caption tr thead tbody tfoot".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure".split())
# an opening tag ends the open elements named here, up to the nearest element that keeps them apart
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
}
FOREIGN = ("svg", "math")  # in these a closing slash ends an element
GROUPS = {"thead", "tbody", "tfoot"}
# a part of a table ends all that is open inside the nearest element named here
PARTS = {"tr": {"table", *GROUPS}, **dict.fromkeys(("td", "th"), {"table", *GROUPS, "tr"}), **dict.fromkeys(("caption", "colgroup", *GROUPS), {"table"})}
_GONE = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_EMPTY = re.compile(r"\n{2,}")


class Node:
    """An element: its tag, attributes, and children, which are nodes or strings."""

    __slots__ = ("tag", "attrs", "children", "shown")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.attrs, self.children, self.shown = tag, attrs, [], True

    def hidden(self) -> bool:
        """Whether nothing of the element is on the page; see ``shown`` for its own text."""
        return self.tag in HIDDEN or "hidden" in self.attrs or self.tag == "dialog" and "open" not in self.attrs or bool(_GONE.search(self.attrs.get("style") or ""))

    def span(self, name: str, most: int) -> int:
        """The columns or rows that a cell covers."""
        value = (self.attrs.get(name) or "").strip()
        return min(most, max(1, int(value))) if value.isascii() and value.isdigit() and len(value) < 9 else 1


class TreeBuilder(HTMLParser):
    """Builds a tree from any markup: missing end tags are implied and stray ones are dropped."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]
        self.count: Counter[str] = Counter()  # open elements by tag: a look at it saves most walks up the stack

    def cut(self, depth: int) -> None:
        """Close the open elements from ``depth`` on."""
        self.count.subtract(x.tag for x in self.open[depth:])
        del self.open[depth:]

    def end(self, tags: set[str], within: set[str]) -> None:
        """Close the outermost of the open ``tags`` that lies inside the nearest element of ``within``."""
        if not any(self.count[t] for t in tags):
            return
        found = None
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in within:
                break
            if self.open[depth].tag in tags:
                found = depth
        if found:
            self.cut(found)

    def add(self, node: Node) -> None:
        """Put a node into the innermost open element, and open it."""
        self.open[-1].children.append(node)
        self.open.append(node)
        self.count[node.tag] += 1

    def begin_part(self, tag: str) -> None:
        """Go back to where a part of the innermost table belongs; a cell outside a row begins one."""
        depth = len(self.open) - 1
        while depth and self.open[depth].tag not in PARTS[tag]:
            depth -= 1
        self.cut(depth + 1)
        if tag in ("td", "th") and self.open[-1].tag != "tr":
            self.add(Node("tr", {}))

    def handle_starttag(self, tag, attrs, closed=False):
        if tag in ("html", "body"):
            self.end({"head"}, set())
            return
        if tag in BLOCK:
            self.end({"head"}, set())
            self.end({"p"}, {"td", "th", "table", "button", "caption", "object"})
        if tag in CLOSES:
            self.end(*CLOSES[tag])
        if tag in PARTS and self.count["table"]:
            self.begin_part(tag)
        if tag == "form" and self.open[-1].tag in PARTS["td"]:
            return  # a form between the parts of a table holds none of them
        self.add(Node(tag, dict(attrs)))
        if tag in VOID or closed and any(self.count[t] for t in FOREIGN):
            self.cut(len(self.open) - 1)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs, closed=True)  # a closing slash has no meaning in other elements

    def handle_endtag(self, tag):
        if not self.count[tag]:
            return
        border = {"table"} if tag != "table" else set()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self.cut(depth)
                break
            if self.open[depth].tag in border:
                break

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)  # browsers take <![...> for a comment

    def close(self):
        if self.rawdata.startswith("<!--"):
            self.rawdata = ""  # a comment without an end hides the rest of the page
        super().close()

    def handle_data(self, data):
        if self.open[-1].tag == "head" and not data.isspace():
            self.cut(len(self.open) - 1)
        self.open[-1].children.append(data)


def _width(text: str) -> int:
    """Columns that a text takes in a terminal: wide characters take two, combining ones none."""
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


class Page:
    """Lines of text under construction."""

    def __init__(self):
        self.lines: list[str] = []
        self.line, self.gap, self.blank, self.mark = "", False, False, ""

    def text(self, data: str, pre: bool) -> None:
        if pre:
            first, *rest = data.replace("\r\n", "\n").split("\n")
            self.put(first)
            for x in rest:
                self.newline(True)
                self.put(x)
            return
        flat = _SPACE.sub(" ", data)
        if flat.startswith(" "):
            self.gap = True
        if core := flat.strip(" "):
            self.put((" " if self.gap and self.line and not self.line.endswith(" ") else "") + core)
            self.gap = flat.endswith(" ")

    def put(self, data: str) -> None:
        if data:
            if self.blank and self.lines and self.lines[-1]:
                self.lines.append("")
            self.blank = False
            self.line += data

    def newline(self, always: bool = False) -> None:
        if self.line or always:
            self.lines.append(self.line.rstrip())
        self.line, self.gap = "", False

    def block(self, spaced: bool, begins: bool = False) -> None:
        """A block begins or ends here; the first one in a list item goes on behind the item's mark."""
        if begins and self.mark and self.line == self.mark:
            return
        self.newline()
        self.blank = self.blank or spaced

    def done(self) -> str:
        self.newline()
        return "\n".join(self.lines).strip("\n")


def _rows(table: Node) -> Iterator[list[Node]]:
    """Cells of each visible row, without those of inner tables."""
    held = [c for c in reversed(table.children) if isinstance(c, Node)]
    while held:
        node = held.pop()
        if node.hidden() or node.tag == "caption":
            continue
        if node.tag == "tr":
            yield [c for c in node.children if isinstance(c, Node) and c.tag in ("td", "th") and not c.hidden()]
        elif node.tag in GROUPS:
            held += [c for c in reversed(node.children) if isinstance(c, Node)]


def _loose(table: Node) -> Iterator[Node | str]:
    """What stands in a table outside its cells and captions."""
    held = list(reversed(table.children))
    while held:
        node = held.pop()
        if isinstance(node, str):
            if not node.isspace():
                yield node
        elif node.tag == "tr" or node.tag in GROUPS:
            held += [] if node.hidden() else reversed(node.children)
        elif node.tag not in ("td", "th", "caption", "colgroup", "col"):
            yield node


def _columns(rows: list[list[Node]]) -> list[list[int]]:
    """The column of each cell, past those that wider or taller cells cover; columns where no cell begins don't count."""
    taken: dict[int, int] = {}  # columns that a cell further up still covers, with the number of rows
    places = []
    for row in rows:
        at, own, below = 0, [], {c: n - 1 for c, n in taken.items() if n > 1}
        for cell in row:
            while at in taken:
                at += 1
            own.append(at)
            wide, tall = cell.span("colspan", 1000), cell.span("rowspan", 65534)
            if tall > 1:
                below.update(dict.fromkeys(range(at, at + wide), tall - 1))
            at += wide
        places.append(own)
        taken = below
    number = {c: k for k, c in enumerate(sorted({c for own in places for c in own}))}
    return [[number[c] for c in own] for own in places]


def _table(table: Node, tables: dict[int, str]) -> str:
    """The captions of a table, and its rows as lines whose cells begin in the same columns; no line is empty."""
    out = [render(c, tables) for c in table.children if isinstance(c, Node) and c.tag == "caption" and not c.hidden()]
    rows = list(_rows(table))
    if all(len(row) < 2 for row in rows):  # old pages nest such tables deeply, so their lines stay together
        return _EMPTY.sub("\n", "\n".join(filter(None, out + [render(cell, tables) for row in rows for cell in row])))
    grid = [{c: render(cell, tables).split("\n") for c, cell in zip(own, row)} for own, row in zip(_columns(rows), rows)]
    widths: Counter[int] = Counter()
    for row, cells in zip(grid, rows):
        for (c, lines), cell in zip(row.items(), cells):
            if cell.span("colspan", 1000) == 1 or c == max(row):
                widths[c] = max(widths[c], *map(_width, lines))
    for row in grid:
        last = max(row, default=-1)
        for k in range(max(map(len, row.values()), default=0)):
            cells = [row[c][k] if c in row and k < len(row[c]) else "" for c in range(last + 1)]
            out.append(" | ".join(x + " " * (widths[c] - _width(x)) for c, x in enumerate(cells)).rstrip(" |") if any(cells) else "")
    return _EMPTY.sub("\n", "\n".join(filter(None, out)))


def lay_out(root: Node) -> dict[int, str]:
    """Find out what is visible below a node, and render its tables, inner ones first."""
    held, tables = [root], []
    while held:
        node = held.pop()
        if node.tag == "table":
            tables.append(node)
        for child in node.children:
            if isinstance(child, Node) and not child.hidden():
                own = _VISIBILITY.search(child.attrs.get("style") or "")
                child.shown = own[1].lower() == "visible" if own else node.shown
                held.append(child)
    texts: dict[int, str] = {}
    for table in reversed(tables):
        texts[id(table)] = _table(table, texts)
    return texts


def render(root: Node, tables: dict[int, str]) -> str:
    """The visible text below a node, with its tables as given by :func:`lay_out`.  The walk keeps its own
    stack, so depth is no limit."""
    page = Page()
    stack: list = [("open", c, root.shown, False, 0) for c in reversed(root.children)]
    numbers: dict[int, int] = {}
    while stack:
        what, node, shown, pre, depth = stack.pop()
        if isinstance(node, str):
            if shown:
                page.text(node, pre)
        elif what == "close":
            page.block(node.tag in SPACED and not (depth and node.tag in ("ul", "ol")))
        elif not node.hidden():
            tag = node.tag
            if tag == "br":
                page.newline(True)
                continue
            if tag == "img" and node.attrs.get("alt") and node.shown:
                page.text(node.attrs["alt"], False)
            if tag in BLOCK:
                page.block(tag in SPACED and not (depth and tag in ("ul", "ol")), begins=True)
                stack.append(("close", node, True, pre, depth))
            if tag == "table":
                page.put(tables[id(node)])
                page.newline()
                # text between cells is shown before the table by browsers, and must not be lost
                stack += [("open", c, node.shown, pre, depth) for c in reversed(list(_loose(node)))]
                continue
            if tag in ("ul", "ol", "menu"):
                depth += 1
                for n, item in enumerate((c for c in node.children if isinstance(c, Node) and c.tag == "li" and not c.hidden()), 1):
                    numbers[id(item)] = n if tag == "ol" else 0
            if tag == "li" and node.shown:
                n = numbers.get(id(node), 0)
                page.put("  " * max(0, depth - 1) + (f"{n}. " if n else "- "))
                page.mark = page.line
            stack += [("open", c, node.shown, pre or tag in ("pre", "textarea"), depth) for c in reversed(node.children)]
    return page.done()


def visible_text(html: str | None) -> str | None:
    """The visible text of a page: null for null, empty for a page without any."""
    if html is None:
        return None
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return render(builder.root, lay_out(builder.root))


def page_texts(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as (page_id, url, text): one row for each row, in any order.

    Text keeps its paragraphs (an empty line apart), line breaks, list marks and numbers, and tables
    with aligned cells.  Scripts, styles, hidden elements and comments are left out; navigation and
    footers are visible and stay.  Broken markup is mended as browsers do in the common cases.  A null
    page gives a null text, one without visible text an empty one.  Repeated rows and null ids stay as
    they are; other columns are ignored."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": [visible_text(x) for x in batch["html"]]})

    return pages.select(F.col("page_id").cast("string"), F.col("url").cast("string"), F.col("html").cast("string")).mapInPandas(extract, "page_id string, url string, text string").withColumn("page_id", F.col("page_id").cast("long"))
