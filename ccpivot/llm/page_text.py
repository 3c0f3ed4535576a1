"""The visible text of web pages, laid out as a browser would order it.

A page becomes a tree first, with the end tags that HTML lets authors leave out
put in place.  The text of what is shown is then written block by block: blank
lines around paragraphs, markers before list items, and table cells in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset("script style textarea title xmp iframe noembed noframes noscript".split())
HIDDEN = frozenset(
    "head script style template title noscript iframe noembed noframes datalist object audio video canvas".split())
# What formulas and drawings hold besides the text they show.
UNDRAWN = frozenset("annotation annotation-xml defs desc metadata symbol clippath mask marker pattern".split())
# In formulas and drawings, text that stands apart from what is next to it.
APART = frozenset("text foreignobject mtd".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure fieldset".split())
BLOCKS = SPACED | frozenset(
    "html body address article aside details dialog dd div dt figcaption footer form header hgroup hr legend li main nav "
    "section summary caption tr center menu search".split())
# An opening tag of the key ends an open element of the first set, unless one of the second stands between.
_IN_TABLE = frozenset({"table"})
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, _IN_TABLE), "th": ({"td", "th"}, _IN_TABLE),
    "tr": ({"tr", "caption", "colgroup"}, _IN_TABLE),
    "tbody": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, _IN_TABLE),
    "thead": ({"caption", "colgroup", "tbody"}, _IN_TABLE), "tfoot": ({"thead", "tbody"}, _IN_TABLE),
    "body": ({"head"}, set()), "option": ({"option"}, {"select"}),
}
_PARAGRAPH_STOPS = frozenset("td th table caption button object li".split())
_HEAD_ONLY = frozenset("head title meta link style script base noscript template html".split())
# Form fields whose value shows.
_SHOWN_INPUTS = frozenset("submit reset button text search email url tel number".split())
# Columns are padded up to this width; wider cells only get a gap after them.
MAX_PADDING = 40
MAX_SPAN = 1000
# Elements nested deeper than this become neighbours, as in browsers.
MAX_DEPTH = 512
ROWS_PER_SLICE = 256

_TOKEN = re.compile(
    r"<!--(?:.*?-->|.*)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)"
    r"(?P<attributes>(?:[^>\"']|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)|<[!?/][^>]*>?",
    re.S)
_LINE_BREAK = re.compile(r"\r?\n")
_STYLE_HIDES = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")


class Element:
    """A node of the page's tree; a child is another node or a string."""

    __slots__ = ("tag", "attributes", "drawn", "children")

    def __init__(self, tag: str, attributes: str = "", drawn: bool = False):
        self.tag, self.attributes, self.drawn, self.children = tag, attributes, drawn, []

    def is_apart(self) -> bool:
        return self.tag in ("select", "option", "input") or self.drawn and self.tag in APART

    def attribute(self, name: str) -> str | None:
        """An attribute's value, empty if it has none, or None without the attribute."""
        for key, *values in _ATTRIBUTE.findall(self.attributes):
            if key.lower() == name:
                return unescape("".join(values))
        return None

    def span(self, name: str) -> int:
        """The columns or rows that a table cell spans; 0 rows stand for all that follow in its section."""
        value = self.attribute(name) or ""
        return min(int(value), MAX_SPAN) if re.fullmatch(r"[0-9]{1,5}", value) else 1

    def is_hidden(self) -> bool:
        if self.tag in HIDDEN or self.drawn and self.tag in UNDRAWN:
            return True
        if self.tag == "dialog" and self.attribute("open") is None:
            return True
        a = self.attributes.lower()
        if not any(word in a for word in ("hidden", "none", "collapse", "popover")):
            return False
        return (self.attribute("hidden") is not None or self.attribute("popover") is not None
                or bool(_STYLE_HIDES.search(self.attribute("style") or "")))

    def shown_children(self) -> list:
        """What of the content shows: a closed ``details`` has only its summary, a ``select`` some options."""
        if self.tag == "select":
            return self.shown_options()
        if self.tag == "details" and self.attribute("open") is None:
            return [e for e in self.children if isinstance(e, Element) and e.tag == "summary"][:1]
        if self.tag == "input" and (self.attribute("type") or "text").lower() in _SHOWN_INPUTS:
            return [self.attribute("value") or ""]
        return self.children

    def shown_options(self) -> list[Element]:
        """The options of a select that show: all of a list box, or the chosen one of a menu."""
        options, todo = [], self.children[::-1]
        while todo:
            e = todo.pop()
            if isinstance(e, Element):
                if e.tag == "option":
                    options.append(e)
                todo.extend(reversed(e.children))
        rows = self.attribute("size") or ""
        if self.attribute("multiple") is not None or re.fullmatch(r"0*[1-9]\d+|0*[2-9]", rows):
            return options
        chosen = [e for e in options if e.attribute("selected") is not None]
        return chosen[-1:] or [e for e in options if e.attribute("disabled") is None][:1]


def build_tree(html: str) -> Element:
    """The page as a tree; unknown end tags are dropped and open elements end with their parents."""
    root = Element("html")
    stack, n_open, at = [root], {"html": 1}, 0

    def close(depth: int) -> None:
        for e in stack[depth:]:
            n_open[e.tag] -= 1
        del stack[depth:]

    def find(tags, stops) -> int:
        """Depth of the innermost open element of ``tags``, or 0."""
        if not any(n_open.get(t) for t in tags):
            return 0
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                return depth
            if stack[depth].tag in stops:
                return 0
        return 0

    while m := _TOKEN.search(html, at):
        if m.start() > at:
            stack[-1].children.append(unescape(html[at : m.start()]))
        at, tag = m.end(), (m["tag"] or "").lower()
        if not tag:
            continue
        if m["end"]:
            if tag == "br":
                stack[-1].children.append(Element("br"))
            elif depth := find((tag,), () if tag == "table" else _IN_TABLE):
                close(depth)
            continue
        if tag in ("html", "body") and n_open.get(tag):
            continue
        if n_open.get("head") and tag not in _HEAD_ONLY and (depth := find(("head",), ())):
            close(depth)
        if tag in ENDS and (depth := find(*ENDS[tag])):
            close(depth)
        elif n_open.get("p") and tag in BLOCKS and (depth := find(("p",), _PARAGRAPH_STOPS)):
            close(depth)
        drawn = tag in ("svg", "math") or bool(n_open.get("svg") or n_open.get("math"))
        element = Element(tag, m["attributes"], drawn)
        stack[-1].children.append(element)
        if drawn and m["attributes"].endswith("/"):
            continue
        if tag in RAW_TEXT:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(html, at)
            stop = end.start() if end else len(html)
            text = html[at:stop]
            element.children.append(re.sub(r"\A\r?\n", "", unescape(text)) if tag == "textarea" else text)
            at = stop
            if end:
                at = html.find(">", stop) + 1 or len(html)
        elif tag not in VOID and len(stack) < MAX_DEPTH:
            stack.append(element)
            n_open[tag] = n_open.get(tag, 0) + 1
            if tag == "pre" and (line_break := _LINE_BREAK.match(html, at)):
                at = line_break.end()
    if at < len(html):
        stack[-1].children.append(unescape(html[at:]))
    return root


class _Flow:
    """Lines of one column of text: the page, or a table cell."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space = self.blank = False
        self.indent = 0
        self.marker = ""

    def inline(self, text: str) -> None:
        words = text.split()
        if not words:
            self.space = self.space or bool(text)
            return
        if self.line and (self.space or text[0].isspace()):
            self.line.append(" ")
        self.line.append(" ".join(words))
        self.space = text[-1].isspace()

    def end_line(self, even_empty: bool = False) -> None:
        text = "".join(self.line)
        if text or even_empty:
            if self.blank and self.lines:
                self.lines.append("")
            self.blank = False
            lead = " " * max(0, self.indent - len(self.marker)) + self.marker
            self.lines.append((lead + text).rstrip())
            self.marker = ""
        self.line, self.space = [], False

    def preformatted(self, text: str) -> None:
        first, *rest = text.split("\n")
        self.line.append(first)
        for line in rest:
            self.end_line(even_empty=True)
            self.line.append(line)


def _fill_spanned(rows: list[list[tuple[str, int, int]] | None]) -> list[list[tuple[str, int]]]:
    """Rows of ``(cell text, columns it spans)``, with empty cells below those that span rows.

    The input's cells also have the number of rows they span.  None begins a new
    section of the table, which no cell reaches into.  Rows without cells are left out.
    """
    out, held = [], []
    for row in rows:
        if row is None:
            held = []
            continue
        filled, column, new, above = [], 0, [], iter([*held, (float("inf"), 0, 0)])
        at, width, _ = next(above)
        for text, across, down in row:
            while at <= column:
                if at + width > column:
                    filled.append(("", at + width - column))
                    column = at + width
                at, width, _ = next(above)
            filled.append((text, across))
            if down > 1:
                new.append((column, across, down))
            column += across
        held = sorted((c, across, down - 1) for c, across, down in held + new if down > 1)
        if row:
            out.append(filled)
    return out


def _format_table(spanning: list[list[tuple[str, int, int]] | None]) -> list[str]:
    """Rows of ``(cell text, columns, rows it spans)`` as lines with the cells of a column below each other."""
    widths: dict[int, int] = {}
    rows = _fill_spanned(spanning)
    for row in rows:
        column = 0
        for text, span in row:
            if span == 1:
                widest = max(map(len, text.split("\n")))
                widths[column] = max(widths.get(column, 0), min(widest, MAX_PADDING))
            column += span
    out = []
    for row in rows:
        cells, column = [], 0
        for text, span in row:
            width = sum(widths.get(c, 0) for c in range(column, column + span)) + 2 * (span - 1)
            cells.append((text.split("\n"), min(width, MAX_PADDING)))
            column += span
        for k in range(max((len(lines) for lines, _ in cells), default=0)):
            out.append("  ".join((lines[k] if k < len(lines) else "").ljust(width) for lines, width in cells).rstrip())
    return out


def render(root: Element) -> str:
    """The visible text below ``root``."""
    flow = _Flow()
    outer: list[_Flow] = []
    tables: list[list[list[tuple[str, int, int]] | None]] = []
    lists: list[list] = []
    preformatted = 0
    todo: list[tuple[object, bool]] = [(root, False)]
    while todo:
        node, leaving = todo.pop()
        if isinstance(node, str):
            flow.preformatted(node) if preformatted else flow.inline(node)
            continue
        tag = node.tag
        if not leaving:
            if node.is_hidden():
                continue
            if tag == "br":
                flow.end_line(even_empty=True)
                continue
            if tag in ("td", "th") and tables:
                if not tables[-1] or tables[-1][-1] is None:
                    tables[-1].append([])
                outer.append(flow)
                flow = _Flow()
            elif tag in BLOCKS:
                flow.end_line()
                flow.blank = flow.blank or tag in SPACED and not (tag in ("ul", "ol") and lists)
            if tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("thead", "tbody", "tfoot") and tables:
                tables[-1].append(None)
            elif tag == "table":
                tables.append([])
            elif tag in ("ul", "ol", "menu"):
                start = node.attribute("start") if tag == "ol" else None
                lists.append([tag, int(start) if re.fullmatch(r"-?\d{1,9}", start or "") else 1])
                flow.indent += 4 if tag == "ol" else 2
            elif tag == "li":
                flow.marker = "- "
                if lists and lists[-1][0] == "ol":
                    flow.marker = f"{lists[-1][1]}. "
                    lists[-1][1] += 1
            elif tag in ("blockquote", "dd"):
                flow.indent += 2
            elif tag == "pre":
                preformatted += 1
            elif tag == "textarea":
                flow.end_line()
                preformatted += 1
            elif node.is_apart():
                flow.space = True
            elif tag == "hr":
                flow.inline("---")
                flow.end_line()
            todo.append((node, True))
            todo.extend((child, False) for child in reversed(node.shown_children()))
            continue
        if tag in ("td", "th") and tables:
            flow.end_line()
            tables[-1][-1].append(("\n".join(flow.lines), max(node.span("colspan"), 1), node.span("rowspan") or MAX_SPAN))
            flow = outer.pop()
            continue
        if tag in BLOCKS:
            flow.end_line()
            flow.marker = "" if tag == "li" else flow.marker
        if tag == "table":
            for line in _format_table(tables.pop()):
                flow.line.append(line)
                flow.end_line()
        elif tag in ("ul", "ol", "menu"):
            lists.pop()
            flow.indent -= 4 if tag == "ol" else 2
        elif tag in ("blockquote", "dd"):
            flow.indent -= 2
        elif tag == "pre":
            preformatted -= 1
        elif tag == "textarea":
            flow.end_line()
            preformatted -= 1
        elif node.is_apart():
            flow.space = True
        if tag in SPACED and not (tag in ("ul", "ol") and lists):
            flow.blank = True
    flow.end_line()
    return "\n".join(flow.lines).strip("\n")


def page_text(html: str | None) -> str:
    """The visible text of one page; empty for null."""
    return render(build_tree(html)) if html else ""


def extract_text(pages: DataFrame, keep: list[Column | str] = ()) -> DataFrame:
    """``keep`` columns and ``text``, the visible text of ``html``, for every row of ``pages``."""
    chosen = pages.select(*keep, F.col("html").alias("_html"))
    schema = chosen.drop("_html").withColumn("text", F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), ROWS_PER_SLICE):
                batch = whole.slice(at, ROWS_PER_SLICE)
                text = pa.array([page_text(h) for h in batch["_html"].to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], text], schema.names)

    return chosen.mapInArrow(run, schema)
