"""Visible text of web pages, laid out as a reader sees it.

A forgiving tree builder adds the end tags that HTML lets authors omit. The tree is then rendered: blocks on
lines of their own, paragraphs apart, list items with marks, table cells in aligned columns. Scripts, styles,
the page's head and hidden elements are left out; everything else that is visible stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.tables import read_table

# A comment or declaration; and these or a tag with quoted attributes. A tag with an open quote, or with dozens of
# quotes before any '>' outside them, ends at the next '>', so that reading takes linear time on any page.
REMARK = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?", re.DOTALL)
MARKUP = re.compile(
    REMARK.pattern + r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'){0,100}+|[^>]*+)>""", re.DOTALL
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
SHOWN_STYLE = re.compile(r"display\s*:|visibility\s*:", re.IGNORECASE)
STYLE_REMARK = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)

# Elements by how they are read and laid out.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed"}
UNSEEN = {"script", "style", "title", "head", "template", "iframe", "noembed", "datalist", "object", "audio", "video", "canvas"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
APART = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr"}
BLOCKS = APART | {
    "address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption",
    "footer", "form", "header", "html", "legend", "li", "main", "menu", "nav", "option", "section", "summary",
}
# A start tag ends these open elements, unless one of the second set stands between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "caption"}, {"table"}), "thead": ({"caption"}, {"table"}), "body": ({"head"}, set()),
}
# What may stand in a page's head; any other start tag, and any text, ends an open head.
IN_HEAD = {"base", "basefont", "bgsound", "head", "html", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
# Deeper elements become siblings, as browsers do it too; no text is lost.
DEEPEST = 150
GAP = "  "


class Node:
    """An element with its children, which are nodes and pieces of text."""

    __slots__ = ("tag", "hidden", "span", "down", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.children, self.span, self.down, self.attributes = tag, [], 1, 1, attributes
        self.hidden = tag in UNSEEN
        if attributes and ("hidden" in attributes.lower() or "none" in attributes.lower() or "span" in attributes.lower()):
            found = self.named()
            self.hidden |= "hidden" in found or bool(HIDDEN_STYLE.search(found.get("style", "")))
            self.hidden |= tag == "input" and found.get("type", "").lower() == "hidden"
            self.span, self.down = (min(int(n), 100) if n.isdecimal() and int(n) else 1
                                    for n in (found.get(k, "1").strip()[:9] for k in ("colspan", "rowspan")))

    def named(self) -> dict[str, str]:
        """Attributes by their names in lower case."""
        return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(self.attributes)}

    def selectors(self) -> set[str]:
        """The simple style selectors that pick this element: by tag, class or id, or by tag and one of the others."""
        found = self.named() if self.attributes else {}
        marks = ["." + name for name in found.get("class", "").split()] + ["#" + name for name in found.get("id", "").split()]
        return {self.tag, *marks, *(self.tag + mark for mark in marks)}


def hidden_selectors(styles: str) -> set[str]:
    """Selectors whose elements a style sheet hides; later rules win, and blocks for some media only are left out."""
    found, depth, selector = set(), 0, ""
    parts = re.split(r"([{}])", STYLE_REMARK.sub("", styles))
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            depth += 1
            selector = text.rpartition(";")[2].strip() if depth == 1 else selector
            continue
        if depth == 1 and not selector.startswith("@"):
            names = {name.strip() for name in selector.split(",")}
            if HIDDEN_STYLE.search(text):
                found |= names
            elif SHOWN_STYLE.search(text):
                found -= names
        depth = max(depth - 1, 0)
    return found


def hide_by_style(root: Node, styles: str) -> None:
    """Mark the elements that the page's own style sheets hide."""
    unseen, todo = hidden_selectors(styles), [root]
    while unseen and todo:
        node = todo.pop()
        node.hidden |= not unseen.isdisjoint(node.selectors())
        todo += [child for child in node.children if isinstance(child, Node)]


def build_tree(page: str) -> Node:
    """The page's elements, with omitted end tags added and stray ones ignored."""
    root = Node("root")
    stack, at, styles = [root], 0, []
    last = page.rfind(">") + 1  # no tag ends behind it
    while at < len(page):
        found = MARKUP.search(page, at, max(at, last)) or REMARK.search(page, max(at, last))
        text = page[at : found.start() if found else len(page)]
        if text:
            if stack[-1].tag == "head" and text.strip():
                stack.pop()
            stack[-1].children.append(unescape(text) if "&" in text else text)
        if not found:
            break
        at = found.end()
        if found.re is REMARK or not found[2]:
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                break  # an open comment hides the rest
            continue
        tag = found[2].lower()
        if found[1]:
            if tag == "p" and not any(n.tag == "p" for n in stack):
                stack[-1].children.append(Node("p"))
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if stack[depth].tag in ("table", "td", "th") and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html"):
                    break
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            stack.pop()
        ends, within = ({"p"}, {"table", "td", "th", "button", "object"}) if tag in BLOCKS else (set(), set())
        for close, stop in ((ends, within), ENDS.get(tag, (set(), set()))):
            for depth in range(len(stack) - 1, 0, -1) if close else ():
                if stack[depth].tag in close:
                    del stack[depth:]
                    break
                if stack[depth].tag in stop:
                    break
        node = Node(tag, found[3])
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(page, at)
            text = page[at : end.start() if end else len(page)]
            node.children.append(unescape(text) if tag == "textarea" else text)
            if tag == "style":
                styles.append(text)
            at = end.end() if end else len(page)
        elif tag not in EMPTY and len(stack) < DEEPEST:
            stack.append(node)
    if styles:
        hide_by_style(root, "\n".join(styles))
    return root


class Layout:
    """Lines of text that grow with inline text, line ends and gaps."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank = self.gap = False

    def inline(self, text: str) -> None:
        """Add text with its white space collapsed, also over element borders."""
        words = text.split()
        if not words:
            self.blank |= bool(text)
            return
        space = " " if self.line and (self.blank or text[0].isspace()) else ""
        self._open()
        self.line.append(space + " ".join(words))
        self.blank = text[-1].isspace()

    def _open(self) -> None:
        if self.gap and self.lines and not self.line:
            self.lines.append("")
        self.gap = False

    def end_line(self, forced: bool = False) -> None:
        if self.line or forced:
            self.lines.append("".join(self.line))
        self.line, self.blank = [], False

    def block(self, lines: list[str], gap: bool = False) -> None:
        """Add finished lines."""
        self.end_line()
        if lines:
            self.gap |= gap
            self._open()
            self.lines += lines
            self.gap = gap


def lay_out(node: Node, preserved: bool = False) -> list[str]:
    """The visible lines of an element."""
    out = Layout()
    _fill(out, node, preserved)
    out.end_line()
    while out.lines and not out.lines[-1].strip():
        out.lines.pop()
    return out.lines


def _fill(out: Layout, node: Node, preserved: bool) -> None:
    number = 0
    for child in node.children:
        if isinstance(child, str):
            if preserved:
                first, *rest = child.split("\n")
                out._open()
                out.line.append(first)
                for line in rest:
                    out.end_line(forced=True)
                    out.line.append(line)
            else:
                out.inline(child)
        elif child.hidden:
            continue
        elif child.tag == "br":
            out.end_line(forced=True)
        elif child.tag == "table":
            out.block(_table(child), gap=True)
        elif child.tag == "li":
            number += 1
            mark = f"{number}. " if node.tag == "ol" else "- "
            lines = lay_out(child)
            out.block([(mark if i == 0 else " " * len(mark)) + line if line else line for i, line in enumerate(lines)])
        elif child.tag in BLOCKS:
            lines = lay_out(child, preserved or child.tag == "pre")
            out.block(["  " + x if x else x for x in lines] if child.tag in ("dd", "blockquote") else lines, gap=child.tag in APART)
        else:
            _fill(out, child, preserved or child.tag == "textarea")


def _table(table: Node) -> list[str]:
    """Rows with their cells in aligned columns; captions and stray content come first."""
    before, rows, todo = Node("div"), [], list(reversed(table.children))
    while todo:
        part = todo.pop()
        if isinstance(part, Node) and part.hidden:
            continue
        if isinstance(part, Node) and part.tag in ("thead", "tbody", "tfoot"):
            todo += reversed(part.children)
        elif isinstance(part, Node) and part.tag in ("tr", "td", "th"):
            loose = part.tag != "tr"
            cells = [part] if loose else [c if isinstance(c, Node) and c.tag in ("td", "th") else _cell(c) for c in part.children]
            rows.append([(c.span, c.down, lay_out(c)) for c in cells if not c.hidden and (c.tag != "div" or lay_out(c))])
        else:
            before.children.append(part)
    widths: dict[int, int] = {}
    taken: dict[int, int] = {}  # rows for which a cell from above still takes a column
    placed = []
    for row in rows:
        column, cells, below = 0, [], {c: n - 1 for c, n in taken.items() if n > 1}
        for span, down, lines in row:
            while column in taken:
                column += 1
            cells.append((column, lines))
            widths.setdefault(column, 0)
            if span == 1:
                widths[column] = max([widths[column], *map(len, lines)])
            if down > 1:
                below |= {column + i: down - 1 for i in range(span)}
            column += span
        placed.append(cells)
        taken = below
    starts = [0]
    for column in range(max(widths, default=0)):
        starts.append(starts[-1] + widths.get(column, 0) + len(GAP))
    laid = lay_out(before)
    for cells in placed:
        for parts in zip_longest(*[lines for _, lines in cells], fillvalue=""):
            line = ""
            for (column, _), text in zip(cells, parts):
                line = (line + GAP if line.strip() else "").ljust(starts[column]) + text
            laid.append(line.rstrip())
    return laid


def _cell(content: Node | str) -> Node:
    """Content that stands in a row without a cell of its own."""
    cell = Node("div")
    cell.children.append(content)
    return cell


def page_text(page: str) -> str:
    """The visible text of one page; plain text comes back with its white space collapsed."""
    return "\n".join(lay_out(build_tree(page)))


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Visible text of every page: the id and ``text``. Null and empty pages give an empty text."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "text": [page_text(p) for p in batch["page"]]})

    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(html_col), F.lit("")).alias("page"))
    return rows.mapInPandas(extract, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)


def document_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of the pages table."""
    return extract_text(read_table(spark, folder, "pages"))
