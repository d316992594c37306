"""Visible text of web pages, laid out as a reader sees it.

A page is read into a tree with the end tags that HTML lets authors leave out. Text that is not shown (scripts,
styles, templates, hidden elements) is dropped, everything else is kept. Blocks start new lines and paragraphs are
set apart by a blank line, list items are indented and get their bullet or number. The cells of a table keep their own
lines and lists, and stand aligned in columns, below and beside cells that span several rows or columns.

Defined results: a NULL page gives NULL, an empty page an empty text; elements that are never closed end with the page;
nesting of any depth is handled, since nothing here is recursive. A quote that is never closed doesn't swallow text: its tag
ends at the next ``>``. Time grows with the length of the page, whatever is wrong in it. In a table that would be mostly
padding (``MOST_PADDING`` times its text) cells are set apart by two blanks instead. Columns other than those named pass
through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

MARKUP = re.compile(r"<(?:!--|[!?]|/?[a-zA-Z])")
# A quote opens a value only right after an equals sign.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)>""")
PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?""")
MAY_HIDE = re.compile("hidden|style", re.IGNORECASE)
UNSEEN_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)(?![\w-])", re.IGNORECASE)
BLANKS = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Content that is text up to the element's own end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("script style template noscript title iframe noembed noframes datalist object".split())
BLOCKS = frozenset("address article aside body dd details dialog div dt fieldset figcaption figure footer form header "
                   "html legend li main nav option optgroup section summary tr caption thead tbody tfoot".split())
SPACED = frozenset("blockquote dl h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split())
CLOSES_P = (BLOCKS | SPACED) - {"option", "optgroup", "tr", "caption", "thead", "tbody", "tfoot", "body", "html"}
# An opening tag ends an open element of these names, unless one of the borders lies between them.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}), "body": ({"head"}, set())}
MOST_PADDING = 20
LARGEST_NUMBER, MOST_COLUMNS = 2 ** 31 - 1, 1000  # as browsers read them


class Element:
    """A node of the page: its tag, its attributes as written, and its children, text among them."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []


def parse(html: str) -> Element:
    """The tree of a page."""
    root = Element("html")
    stack, counts, at = [root], {"html": 1}, 0

    def close(names: set, borders: set) -> None:
        if not any(counts.get(n) for n in names):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in names:
                for gone in stack[i:]:
                    counts[gone.tag] -= 1
                del stack[i:]
                return
            if stack[i].tag in borders:
                return

    last, broken = html.rfind(">"), False
    while found := MARKUP.search(html, at):
        start = found.start()
        if start > at:
            stack[-1].children.append(html[at:start])
        if found[0] == "<!--":
            end = html.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(html)
            continue
        at = start
        if start > last:  # no tag ends any more
            break
        if found[0] in ("<!", "<?"):
            at = html.index(">", start) + 1
            continue
        found = None if broken else TAG.match(html, start)
        if found is None:  # quotes hide the end of this tag, and would hide that of later ones
            broken, found = True, PLAIN_TAG.match(html, start)
        at = found.end()
        tag = found[2].lower()
        if found[1]:
            close({tag}, {"table"} if tag not in ("table", "body", "html") else set())
            continue
        if tag in CLOSES_P:
            close({"p"}, {"table", "td", "th", "button"})
        if tag in IMPLIED:
            close(*IMPLIED[tag])
        node = Element(tag, found[3])
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            node.children.append(html[at:end.start() if end else len(html)])
            at = end.end() if end else len(html)
        elif tag not in VOID:
            stack.append(node)
            counts[tag] = counts.get(tag, 0) + 1
    if at < len(html):
        stack[-1].children.append(html[at:])
    return root


class Lines:
    """Text under construction: finished lines and the pieces of the current one."""

    def __init__(self):
        self.lines: list[str] = []
        self.current: list[str] = []
        self.indent, self.mark = 0, ""

    def text(self, text: str) -> None:
        text = BLANKS.sub(" ", text)
        if self.current and self.current[-1].endswith(" "):
            text = text.lstrip(" ")
        if text and (text != " " or self.current):
            self.current.append(text)

    def end_line(self, apart: bool = False) -> None:
        line = "".join(self.current).strip(" ")
        self.current = []
        if line:
            self.lines.append(" " * max(0, self.indent - len(self.mark)) + self.mark + line)
            self.mark = ""
        if apart and self.lines and self.lines[-1]:
            self.lines.append("")

    def preformatted(self, text: str) -> None:
        first, *rest = text.split("\n")
        self.current.append(first)
        for line in rest:
            self.lines.append("".join(self.current).rstrip())
            self.current = [line]

    def result(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


def aligned(rows: list[list[tuple[list[str], int, int]]]) -> list[str]:
    """Rows of cells (lines, columns, rows) as lines with the cells side by side in columns."""
    placed, taken = [], {}  # taken: the rows that each column is still covered for
    for row in rows:
        at, line = 0, []
        for lines, columns, depth in row:
            while taken.get(at, 0) > 0:
                at += 1
            line.append((at, columns, lines))
            for column in range(at, at + columns):
                taken[column] = depth
            at += columns
        placed.append(line)
        taken = {column: left - 1 for column, left in taken.items() if left > 1}
    ends = sorted({at + columns for row in placed for at, columns, _ in row})
    starts = dict.fromkeys([0, *ends], 0)  # where the text of the column after each cell end begins
    ending: dict[int, list] = {end: [] for end in ends}
    for row in placed:
        for at, columns, lines in row:
            if widest := max(map(len, lines), default=0):
                ending[at + columns].append((at, widest))
    before = 0
    for end in ends:
        starts[end] = max([before, *(starts.get(at, before) + widest + 2 for at, widest in ending[end])])
        before = starts[end]
    out, size = [], sum(len(line) for row in placed for _, _, lines in row for line in lines)
    padding = sum(starts.get(row[-1][0], 0) * max(len(lines) for _, _, lines in row) for row in placed if row)
    pad = padding <= MOST_PADDING * size + 10_000
    for row in placed:
        for i in range(max((len(lines) for _, _, lines in row), default=0)):
            line = ""
            for at, _, lines in row:
                if i < len(lines) and lines[i]:
                    line = (line.ljust(starts.get(at, 0)) if pad else line and line + "  ") + lines[i]
            out.append(line)
    return out


def attributes_of(written: str) -> dict[str, str]:
    """Values by lower-case name; of a repeated attribute the first one counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(written):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def _hidden(written: str) -> bool:
    if not MAY_HIDE.search(written):  # spares most elements the split
        return False
    attributes = attributes_of(written)
    return "hidden" in attributes or bool(UNSEEN_STYLE.search(attributes.get("style", "")))


def _number(written: str, name: str, default: int) -> int:
    found = re.match(r"\s*([+-]?)0*(\d+)", attributes_of(written).get(name, "")) if written else None
    if not found:
        return default
    return min(int(found[2][:11]), LARGEST_NUMBER) * (-1 if found[1] == "-" else 1)


def render(root: Element) -> str:
    """Visible text of a tree."""
    out = Lines()
    writers, tables, lists, pre = [out], [], [], 0
    todo: list[tuple[object, bool]] = [(root, True)]
    while todo:
        node, entering = todo.pop()
        out = writers[-1]
        if isinstance(node, str):
            text = unescape(node) if "&" in node else node
            out.preformatted(text) if pre else out.text(text)
            continue
        tag = node.tag
        if entering:
            if tag in UNSEEN or node.attributes and _hidden(node.attributes):
                continue
            if tag == "br":
                out.end_line()
                continue
            if tag in SPACED or tag in BLOCKS:
                out.end_line(tag in SPACED and not (lists and tag in ("ul", "ol", "p")))
            if tag == "pre":
                pre += 1
            elif tag in ("ul", "ol"):
                lists.append(_number(node.attributes, "start", 1) if tag == "ol" else None)
                out.indent += 2 if tag == "ul" else 3
            elif tag == "li":
                number = lists[-1] if lists else None
                if number is not None:
                    number = lists[-1] = _number(node.attributes, "value", number)
                out.mark = "- " if number is None else f"{number}. "
                if number is not None:
                    lists[-1] += 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables:
                writers.append(Lines())
            todo.append((node, False))
            todo += [(child, True) for child in reversed(node.children)]
            continue
        if tag in ("td", "th") and tables:
            cell = writers.pop().result()
            if not tables[-1]:
                tables[-1].append([])
            columns = min(max(_number(node.attributes, "colspan", 1), 1), MOST_COLUMNS)
            depth = _number(node.attributes, "rowspan", 1) or LARGEST_NUMBER  # 0: to the end of the table
            tables[-1][-1].append((cell.split("\n") if cell else [], columns, max(depth, 1)))
        elif tag == "table":
            out.end_line()
            out.lines += aligned(tables.pop())
        elif tag in ("ul", "ol"):
            out.end_line()
            lists.pop()
            out.indent -= 2 if tag == "ul" else 3
        elif tag == "pre":
            pre -= 1
        if tag in SPACED or tag in BLOCKS:
            out.end_line(tag in SPACED and not (lists and tag in ("ul", "ol", "p")))
        if tag == "li":
            out.mark = ""
    return writers[0].result()


def page_text(html: str | None) -> str | None:
    return None if html is None else render(parse(html))


def extract_text(pages: DataFrame, column: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the visible text of ``column`` in its place, named ``into``."""
    kept = [c for c in pages.columns if c not in (column, into)]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*kept).schema), f"`{into}` string"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[kept].assign(**{into: [page_text(h) if isinstance(h, str) else None for h in batch[column]]})

    return pages.select(*kept, column).mapInPandas(run, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
