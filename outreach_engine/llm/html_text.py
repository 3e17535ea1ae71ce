"""Readable text of web pages, laid out as a browser would show it.

A small tree builder supplies the tags that HTML lets authors leave out;
rules say what is never shown; and a renderer writes the visible text with
blank lines around paragraphs, markers on list items and table cells padded
into columns, also where cells span several rows or columns.  Text under
``visibility: hidden`` is left out unless an element within shows itself again;
nothing shows under ``display: none``.

Lists and tables more than ``MAX_NESTING`` deep in one another lose their
markers and columns, not their text: items and rows still start new lines and
cells stay apart, and the page takes no longer for it.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.pandas.functions import pandas_udf
from pyspark.sql.types import StringType

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("script style template noscript iframe object svg math canvas audio video datalist title".split())
BLOCK = set("""html body address article aside blockquote dd details dialog div dl dt fieldset figcaption figure footer
form header hgroup hr legend main menu nav ol pre search section summary table ul li tr p h1 h2 h3 h4 h5 h6 caption""".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
#: An opening tag closes these open elements, looking no further up than the given ones.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}), "option": ({"option"}, {"select"}),
}
CLOSES["thead"] = CLOSES["tfoot"] = CLOSES["tbody"]
#: A part of a table goes into the nearest of these, also when other elements were opened in between.
TABLE_PARTS = {"caption": {"table"}, "thead": {"table"}, "tbody": {"table"}, "tfoot": {"table"}}
TABLE_PARTS["tr"] = {"table", "thead", "tbody", "tfoot"}
TABLE_PARTS["td"] = TABLE_PARTS["th"] = {"tr", *TABLE_PARTS["tr"]}
#: End tags that also close the cells and tables within.
ENDS_CELLS = {"table", "tr", "tbody", "thead", "tfoot"}
ENDS_PARAGRAPH = BLOCK - {"html", "body", "li", "tr", "caption"}
#: Inline elements whose text never touches their neighbours'.
APART = {"td", "th", "option"}
MAX_NESTING = 50
#: The most columns and rows that a cell can span in HTML.
MAX_COLSPAN, MAX_ROWSPAN = 1000, 65534
_SHOWN = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)", re.IGNORECASE)
_NUMBER = re.compile(r"\s*([+-]?[0-9]{1,9})")
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None] | None = None):
        self.tag, self.attrs, self.children = tag, attrs or {}, []

    def shown(self, around: bool) -> bool | None:
        """Whether text in here is visible, given whether it is ``around``; None if all below is hidden too."""
        if self.tag in HIDDEN:
            return None
        if not self.attrs:
            return around
        style = {name.lower(): value.lower() for name, value in _SHOWN.findall(self.attrs.get("style") or "")}
        if style.get("display", "none" if "hidden" in self.attrs else "") == "none":
            return None
        return {"visible": True, "hidden": False, "collapse": False}.get(style.get("visibility"), around)

    def number(self, name: str, default: int) -> int:
        found = _NUMBER.match(self.attrs.get(name) or "")
        return int(found[1]) if found else default


class TreeBuilder(HTMLParser):
    """Builds the element tree, adding implied tags and forgiving stray ones."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.places: dict[str, list[int]] = {}  # where in ``open`` each tag stands

    def _last(self, tags: set[str]) -> int:
        """Place of the innermost open element with one of these tags; 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def _cut(self, at: int) -> None:
        """Close the open elements from this place on."""
        for node in self.open[at:]:
            self.places[node.tag].pop()
        del self.open[at:]

    def _close(self, tags: set[str], within: set[str]) -> None:
        border = self._last(within)
        while (at := self._last(tags)) > border:
            self._cut(at)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            self.open[-1 if tag == "body" else 0].attrs.update(attrs)
            return
        if tag == "head":
            return  # all that may stand in it is hidden by itself, and anything else ends it
        if tag in ENDS_PARAGRAPH:
            self._close({"p"}, {"table", "td", "th", "li", "div", "article", "section", "button"})
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        if tag in TABLE_PARTS:
            self._cut((self._last(TABLE_PARTS[tag]) or len(self.open)) + 1)
        if tag in ("td", "th") and self.open[-1].tag in ("table", "tbody", "thead", "tfoot"):
            self._push(Node("tr"))
        self._push(Node(tag, dict(attrs)))

    def _push(self, node: Node) -> None:
        self.open[-1].children.append(node)
        if node.tag not in VOID:
            self.places.setdefault(node.tag, []).append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("html", "head", "body"):
            return
        at = self._last({tag})
        if at and (tag in ENDS_CELLS or at >= self._last({"td", "th", "table"})):
            self._cut(at)

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


class Page:
    """Lines being written: inline text joins the last line, blocks start new ones."""

    def __init__(self):
        self.lines, self.line, self.gap = [], "", False

    def text(self, data: str, preformatted: bool) -> None:
        if preformatted:
            first, *rest = data.split("\n")
            self.line += first
            for more in rest:
                self.end_line(keep_empty=True)
                self.line = more
            return
        data = _SPACE.sub(" ", data)
        if not self.line or self.line.endswith(" "):
            data = data.lstrip(" ")
        self.line += data

    def part(self) -> None:
        """Keep what follows apart from the text before it."""
        if self.line.strip(" "):
            self.line = self.line.rstrip(" ") + "  "

    def end_line(self, keep_empty: bool = False) -> None:
        line = self.line.rstrip(" ")
        if line or keep_empty:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.lines.append(line)
        self.line = ""

    def result(self) -> list[str]:
        self.end_line()
        return self.lines


def _columns(groups: list[list[Node]]) -> list[list[tuple[int, int, Node]]]:
    """Each row's cells with their first column and the one after their last.

    A cell that spans rows keeps its columns in them, up to the end of its group of rows.
    """
    rows = []
    for group in groups:
        taken: list[tuple[int, int, int]] = []  # first column, end, last row
        for r, row in enumerate(group):
            taken = sorted(t for t in taken if t[2] >= r)
            placed, column, k = [], 0, 0
            for cell in row.children:
                if isinstance(cell, str) or cell.tag not in ("td", "th") or cell.shown(True) is None:
                    continue
                while k < len(taken) and taken[k][0] <= column:
                    column = max(column, taken[k][1])
                    k += 1
                end = column + min(max(cell.number("colspan", 1), 1), MAX_COLSPAN)
                placed.append((column, end, cell))
                column = end
            for first, end, cell in placed:
                span = cell.number("rowspan", 1)
                if span > 1 or span == 0:  # 0: to the end of the group
                    taken.append((first, end, r + (min(span, MAX_ROWSPAN) or MAX_ROWSPAN) - 1))
            rows.append(placed)
    return rows


def _table(node: Node, shown: bool, depth: int) -> list[str]:
    """Rows of cells, each column as wide as its widest cell; a cell of several lines keeps them.

    Text and elements outside the cells come first, as in a browser, and then the captions.
    """
    groups, outside, captions, visible = [[]], Node("div"), [], {}
    stack = [(child, shown) for child in reversed(node.children)]
    while stack:
        child, around = stack.pop()
        if child is None:
            groups.append([])
        elif isinstance(child, str) or child.tag not in TABLE_PARTS:
            outside.children.append(_as_shown(child, around))
        elif (inner := child.shown(around)) is None:
            continue
        elif child.tag == "caption":
            captions.append(_as_shown(child, around))
        elif child.tag == "tr":
            groups[-1].append(child)
            visible[child] = inner
            outside.children += [_as_shown(c, inner) for c in child.children if isinstance(c, str) or c.tag not in ("td", "th")]
        else:
            stack += [(None, False), *((c, inner) for c in reversed(child.children)), (None, False)]
    outside.children += captions
    out = render(outside, True, depth)
    around = [visible[row] for group in groups for row in group]
    rows = [[(first, end, render(cell, cell.shown(inner), depth)) for first, end, cell in row]
            for row, inner in zip(_columns(groups), around, strict=True)]
    # Where each column's text begins: two spaces after the widest cell that ends there.
    ending: dict[int, list[tuple[int, int]]] = {}
    for first, end, width in {(f, e, max(map(len, lines), default=0)) for row in rows for f, e, lines in row}:
        ending.setdefault(end, []).append((first, width))
        ending.setdefault(first, [])
    begin, at = {}, 0
    for column in sorted(ending):
        at = begin[column] = max([at, *(begin[first] + width + 2 for first, width in ending[column])])
    for row in rows:
        for k in range(max((len(lines) for _, _, lines in row), default=0)):
            line = ""
            for first, _, lines in row:
                if k < len(lines) and lines[k]:
                    line = line.ljust(begin[first]) + lines[k]
            out.append(line.rstrip(" "))
    return out


def _as_shown(child: Node | str, shown: bool) -> Node | str:
    """``child`` for another place in the tree, as visible as where it stood."""
    if shown:
        return child
    moved = Node("span", {"style": "visibility: hidden"})
    moved.children.append(child)
    return moved


def _items(node: Node, shown: bool) -> list[tuple]:
    """Steps for a list's children; items carry their markers."""
    steps, number = [], node.number("start", 1)
    for child in node.children:
        if isinstance(child, Node) and child.tag == "li":
            if child.shown(shown) is not None:
                number = child.number("value", number)
                steps.append(("item", child, shown, f"{number}. " if node.tag == "ol" else "- "))
                number += 1
        elif isinstance(child, Node) or child.strip():
            steps.append(("open", child, shown, False))
    return steps


def render(root: Node, shown: bool = True, depth: int = 0) -> list[str]:
    """The visible lines below ``root``, whose own text is visible if ``shown``."""
    page, nested = Page(), depth < MAX_NESTING
    # Steps to take, last first: a text or element with its surroundings, an item with its marker, or an element's end.
    todo = [("open", child, shown, root.tag == "pre") for child in reversed(root.children)]
    while todo:
        what, node, around, extra = todo.pop()
        if isinstance(node, str):
            if around:
                page.text(node, extra)
        elif what == "close":
            if node.tag in APART:
                page.part()
            else:
                page.end_line()
                page.gap = page.gap or node.tag in SPACED
        elif node.tag == "br":
            if around:
                page.end_line(keep_empty=True)
        elif (inner := node.shown(around)) is None:
            continue
        elif what == "item":
            page.end_line()
            lines = render(node, inner, depth + 1)
            for i, line in enumerate(lines or [""] * inner):
                page.line = (extra if i == 0 and inner else " " * len(extra)) + line if line else ""
                page.end_line(keep_empty=True)
        else:
            if node.tag in APART:
                page.part()
                todo.append(("close", node, False, False))
            elif node.tag in BLOCK:
                page.end_line()
                page.gap = page.gap or node.tag in SPACED
                todo.append(("close", node, False, False))
            if node.tag in ("ul", "ol", "menu") and nested:
                todo += reversed(_items(node, inner))
            elif node.tag == "table" and nested:
                for line in _table(node, inner, depth + 1):
                    page.line = line
                    page.end_line()
            else:
                todo += [("open", child, inner, extra or node.tag == "pre") for child in reversed(node.children)]
    return page.result()


def page_text(html: str | None) -> str | None:
    """A page's visible text; NULL stays NULL."""
    if html is None:
        return None
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    shown = builder.root.shown(True)
    return "" if shown is None else "\n".join(render(builder.root, shown)).strip("\n")


@pandas_udf(StringType())
def _texts(pages: pd.Series) -> pd.Series:
    return pd.Series([page_text(h) for h in pages], dtype=object)


def visible_text(html: Column) -> Column:
    """``page_text`` as a column."""
    return _texts(html)
