"""Visible text of HTML pages, laid out as a reader sees it.

A tree of elements is built first, with the end tags that HTML lets authors
leave out and without what is never shown.  The tree is then rendered: blocks
stand on lines of their own, paragraphs apart, list items behind their marks,
and the cells of a table in aligned columns, also where one spans several.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from html import unescape
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from replicant.llm.blocks import map_texts

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|</([a-zA-Z][^\s/>]*)[^>]*(?:>|\Z)"""
    r"""|<([a-zA-Z][^\s/>]*)([^>"']*+(?:(?:"[^"]*"|'[^']*')[^>"']*+)*+)>|<([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""",
    re.S,
)
SPACE = re.compile(r"[ \t\n\r\f]+")
ATTRIBUTE = re.compile(r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""", re.A)
# Only attributes that hold one of these words can hide an element, or show it inside a hidden one.
MAY_HIDE = re.compile("hidden|style|display|visibility", re.I)
SEEN = {"visible": True, "initial": True, "hidden": False, "collapse": False}
DECLARED = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([\w-]+)")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup, and elements that are not shown.
RAW = set("script style textarea title noscript iframe noembed noframes xmp".split())
HIDDEN = set("head script style title template noscript iframe noembed noframes datalist object audio video canvas".split())
# Formulas and drawings have rules of their own.  By the rules around it and its tag, an element's content follows
# those of HTML, of a formula, of a drawing, where text is not shown, or of a drawing's label, where it is.
RULES = {("svg", "text"): "label", ("svg", "foreignobject"): "html"} | {("math", tag): "html" for tag in ("mi", "mn", "mo", "ms", "mtext")}
UNDRAWN = set("defs symbol clippath mask pattern marker desc metadata annotation annotation-xml mphantom".split())
# Parts of these stand apart: 1 over 2 is not 12.
PARTED = set("mfrac mtable mtr munderover msubsup".split())
# These tags end an open formula or drawing.
LEAVES = set(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small span "
    "strong strike sub sup table tt u ul var".split()
)
# What may stand in a head; any other tag or text ends it.
HEAD = set("base link meta title style script noscript template".split())
# Blocks with an empty line around them, and blocks that only start a new line.
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = APART | set(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header html legend li main menu nav option "
    "search section summary tbody td tfoot th thead tr xmp".split()
)
# An opening tag ends these open elements, as far up as the nearest of the bounds.
CELL, ROW = {"td", "th"}, {"td", "th", "tr"}
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select", "datalist"}),
    "td": (CELL, {"tr", "table"}), "th": (CELL, {"tr", "table"}), "tr": (ROW, {"table"}),
} | {part: (ROW | {"thead", "tbody", "tfoot", "caption"}, {"table"}) for part in ("thead", "tbody", "tfoot")}
# Attributes of these elements tell numbers and spans.
COUNTED, WHOLE = CELL | {"ol", "li"}, re.compile(r"\s*([+-]?\d{1,9})", re.A)
MOST_COLUMNS, MOST_ROWS = 1000, 65534
P_BOUNDS = CELL | {"table", "caption", "button", "template"}
# Table columns are filled up to this width; longer cells push the rest of their row.
WIDEST = 40


def named(attributes: str) -> dict[str, str]:
    """Values by name of a tag's attributes; the first of a name counts."""
    return {name.lower(): unescape(a or b or c) for name, a, b, c in reversed(ATTRIBUTE.findall(attributes))}


def whole(values: dict[str, str], name: str, default: int) -> int:
    """The whole number that an attribute starts with."""
    match = WHOLE.match(values.get(name, ""))
    return int(match[1]) if match else default


def showing(attributes: str, seen: bool, drawn: bool = False) -> tuple[bool, bool]:
    """Whether attributes let an element have a place at all, and whether the text in it is seen.

    A display that is declared overrides `hidden`.  Visibility is that of the
    element around, unless declared.  Elements of drawings may declare both
    properties as attributes too.
    """
    if not MAY_HIDE.search(attributes):
        return True, seen
    values = named(attributes)
    style = {name: values[name].strip().lower() for name in ("display", "visibility") if drawn and name in values}
    style |= DECLARED.findall(values.get("style", "").lower())
    return style.get("display", "none" if "hidden" in values else "") != "none", SEEN.get(style.get("visibility", ""), seen)


def tree(html: str) -> list:
    """The elements of a page, each a tag, its children (texts and elements) and attributes that count."""
    root = ["html", [], {}]
    stack, open_tags, at = [("html", root[1], "html", True)], {}, 0  # tag, children, the rules for them and whether they are seen

    def close(depth: int) -> None:
        for tag, *_ in stack[depth:]:
            open_tags[tag] -= 1
        del stack[depth:]

    def close_nearest(tags: set, bounds: set) -> None:
        """Ends the outermost of the tags that lies above no bound."""
        if not any(open_tags.get(tag) for tag in tags):
            return
        depth, found = len(stack) - 1, 0
        while depth and stack[depth][0] not in bounds and stack[depth][0] != "foreignobject":
            found = depth if stack[depth][0] in tags else found
            depth -= 1
        if found:
            close(found)

    def write(text: str) -> None:
        if stack[-1][0] == "head" and SPACE.sub("", text):
            close(len(stack) - 1)
        _, children, rules, seen = stack[-1]
        if rules in ("html", "label") or rules == "math" and SPACE.sub("", text):
            children.append(text if seen else " ")  # text that is not seen keeps its room

    while at < len(html):
        match = MARKUP.search(html, at)
        start = match.start() if match else len(html)
        if start > at:
            write(unescape(html[at:start]))
        if not match:
            break
        at = match.end()
        if match[1]:
            tag = match[1].lower()
            if open_tags.get(tag):
                depth = len(stack) - 1
                while stack[depth][0] != tag:
                    depth -= 1
                close(depth)
            continue
        tag, attributes = (match[2] or match[4] or "").lower(), match[3] or match[5] or ""
        if not tag:
            if stack[-1][2] != "html" and html.startswith("<![CDATA[", start):
                end = html.find("]]>", start)
                at = end + 3 if end >= 0 else len(html)
                write(html[start + 9 : end if end >= 0 else at])
            continue
        while stack[-1][2] != "html" and tag in LEAVES:
            close(len(stack) - 1)
        if tag == "body" or stack[-1][0] == "head" and tag not in HEAD:
            close_nearest({"head"}, set())
        if tag in BLOCKS:
            close_nearest({"p"}, P_BOUNDS)
        if tag in ENDS:
            close_nearest(*ENDS[tag])
        parent, siblings, around, seen = stack[-1]
        rules = tag if tag in ("svg", "math") else RULES.get((around, tag), around)
        placed, seen = showing(attributes, seen, rules in ("svg", "label"))
        shown = placed and tag not in HIDDEN
        if around != "html":
            # A switch shows the first of its elements.
            shown = shown and tag not in UNDRAWN and not (parent == "switch" and siblings)
        element = [tag if shown else "unshown", [], named(attributes) if tag in COUNTED and attributes else {}]
        if attributes.endswith("/") and (around, rules) != ("html", "html"):
            siblings.append(element)
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*/?>?", re.I).search(html, at)
            if shown and seen:
                element[1].append(unescape(html[at : end.start() if end else len(html)]))
            at = end.end() if end else len(html)
        if around == "svg" != rules or around == "math" and parent in PARTED or tag == "tspan" and named(attributes).keys() & {"x", "y"}:
            siblings += [" ", element, " "]
        elif shown or tag not in RAW:
            siblings.append(element)
        if tag not in VOID and tag not in RAW:
            stack.append((tag, element[1] if shown else [], rules, seen))
            open_tags[tag] = open_tags.get(tag, 0) + 1
    return root


class Page:
    """Collects inline text into lines and keeps the space between blocks."""

    def __init__(self):
        self.lines, self.line, self.gap, self.mark, self.depth, self.kept = [], [], 0, "", 0, 0

    def write(self, text: str) -> None:
        if self.kept:
            first, *rest = text.split("\n")
            self.line.append(first)
            for line in rest:
                self.end(0, True)
                self.line.append(line)
        elif text:
            self.line.append(SPACE.sub(" ", text) if any(mark in text for mark in ("\n", "\t", "  ", "\r", "\f")) else text)

    def end(self, gap: int, blank: bool = False) -> None:
        """Ends the line; `gap` empty lines are to stand before the next one."""
        text = "".join(self.line)
        text = text.rstrip() if self.kept else re.sub(" {2,}", " ", text).strip(" ")
        self.line = []
        if text or blank:
            self.lines += [""] * (self.gap if self.lines else 0)
            self.lines.append("  " * (self.depth - bool(self.mark)) + self.mark + text if text else "")
            self.gap, self.mark = 0, ""
        self.gap = max(self.gap, gap)


def placed_cells(rows: list[list | None]) -> list[list[tuple[int, int, list[str]]]]:
    """Each row's cells with the columns where they start and end; columns in which no cell starts are left out."""
    placed, taken = [], {}  # columns that cells from above still fill, and for how many rows
    for row in rows:
        if row is None:
            taken = {}
            continue
        column, cells, fresh = 0, [], {}
        for lines, across, down in row:
            while column in taken:
                column += 1
            cells.append((column, column + across, lines))
            if down > 1:
                fresh |= dict.fromkeys(range(column, column + across), down)
            column += across
        taken = {column: left - 1 for column, left in (taken | fresh).items() if left > 1}
        placed.append(cells)
    starts = sorted({start for cells in placed for start, _, _ in cells})
    return [[(bisect_left(starts, start), bisect_left(starts, end), lines) for start, end, lines in cells] for cells in placed]


def aligned(rows: list[list | None]) -> list[str]:
    """Lines of a table.

    A cell is a list of lines with the numbers of columns and rows that it
    spans.  None stands between groups of rows, over which no cell reaches.
    """
    table = placed_cells(rows)
    widths = [0] * max((end for cells in table for _, end, _ in cells), default=0)

    def room(start: int, end: int) -> int:
        return sum(widths[start:end]) + 2 * (end - start - 1)

    # The last cell of a row needs no room; cells over several columns use what the others leave them.
    for start, end, lines in sorted((cell for cells in table for cell in cells[:-1]), key=lambda cell: cell[1] - cell[0]):
        widths[end - 1] += max(0, min(WIDEST, max(map(len, lines), default=0)) - room(start, end))
    found = []
    for cells in table:
        for i in range(max((len(lines) for _, _, lines in cells), default=0)):
            parts = []
            for (_, before, _), (start, end, lines) in pairwise([(0, 0, []), *cells]):
                if start > before:
                    parts.append(" " * room(before, start))
                parts.append((lines[i] if i < len(lines) else "").ljust(room(start, end)))
            found.append("  ".join(parts).rstrip())
    return found


def page_text(html: str) -> str:
    """All visible text of a page, laid out; nested elements of any depth need no recursion."""
    page, pages, tables, lists = Page(), [], [], []
    todo = [(tree(html), False)]
    while todo:
        node, leaving = todo.pop()
        if isinstance(node, str):
            page.write(node)
            continue
        tag, children, given = node
        if tag == "unshown":
            continue
        gap = 1 if tag in APART and not (tag in ("ul", "ol") and len(lists) > (leaving or 0)) else 0
        if not leaving:
            if tag == "br":
                page.end(0, not page.line)
                continue
            if tag in BLOCKS:
                page.end(gap)
            if tag in ("ul", "ol", "menu"):
                down = "reversed" in given
                first = sum(child[0] == "li" for child in children if not isinstance(child, str)) if down else 1
                lists.append([whole(given, "start", first), -1 if down else 1] if tag == "ol" else None)
            elif tag == "li":
                page.depth += 1
                page.mark = "- "
                if lists and lists[-1]:
                    number = whole(given, "value", lists[-1][0])
                    page.mark, lists[-1][0] = f"{number}. ", number + lists[-1][1]
            elif tag == "pre":
                page.kept += 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in CELL and tables:
                pages.append(page)
                page = Page()
            todo.append((node, True))
            todo += [(child, False) for child in reversed(children)]
            continue
        if tag in BLOCKS:
            page.end(gap)
        if tag in ("ul", "ol", "menu"):
            lists.pop()
        elif tag == "li":
            page.depth -= 1
            page.mark = ""
        elif tag == "pre":
            page.kept -= 1
        elif tag in CELL and tables:
            if not tables[-1] or tables[-1][-1] is None:
                tables[-1].append([])
            across, down = whole(given, "colspan", 1), whole(given, "rowspan", 1)
            # No rows means all that are left in the group.
            tables[-1][-1].append((page.lines, min(max(across, 1), MOST_COLUMNS), min(down, MOST_ROWS) if down > 0 else MOST_ROWS if down == 0 else 1))
            page = pages.pop()
        elif tag in ("thead", "tbody", "tfoot") and tables:
            tables[-1].append(None)
        elif tag == "table":
            for line in aligned(tables.pop()):
                page.lines += [""] * (page.gap if page.lines else 0) + ["  " * page.depth + line]
                page.gap = 0
            page.gap = 1
    page.end(0)
    return "\n".join(page.lines)


def extract_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html: str = "html") -> DataFrame:
    """The kept columns and `text`, the visible text of each page; empty for a null or empty page.

    Broken markup is read as browsers do: unknown end tags are ignored and
    open elements end with the page.  Repeated rows stay repeated, an empty
    table gives none, and a kept column `text` is replaced.
    """

    def compute(values: pa.Array) -> list[pa.Array]:
        return [pa.array([page_text(value or "") for value in values.to_pylist()], pa.string())]

    return map_texts(pages, "text string", compute, keep, html)


def visible_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
