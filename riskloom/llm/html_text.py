"""Visible text of HTML pages, laid out as a browser would show it.

Tags build a stack of open elements with the end tags that HTML implies; hidden elements
are left out; blocks, list items and table cells are set into lines of their own flow, which
goes into the surrounding flow when the element ends. Paragraphs stand apart by an empty
line, list items carry their bullet or number, and table cells line up in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.textbytes import map_texts

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("script style template noscript title iframe object video audio canvas datalist".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure hr fieldset".split())  # an empty line before and after
BLOCKS = SPACED | set(
    "address article aside body center dd details dialog div dt figcaption footer form header html legend li main menu nav "
    "option search section summary caption thead tbody tfoot tr td th".split()
)
#: Which open elements a start tag ends, and the elements beyond which it doesn't look.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
}
CELL = {"td", "th", "caption"}
WIDEST = 40  # letters; longer cells don't widen their column, so padding stays small
DEEPEST = 16  # lists and quotes within so many others are not indented further

_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
_WHITE = re.compile(r"[ \t\n\r\f]+")


class Flow:
    """Lines of one block, with the line being filled and the space due before the next one."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def end_line(self, forced: bool = False) -> None:
        if self.line or forced:
            text = "".join(self.line)
            self.line = []
            text = _WHITE.sub(" ", text).strip(" ").replace("\x00", " ")
            if text or forced:
                self.add([text])

    def add(self, lines: list[str]) -> None:
        if self.gap and self.lines and lines:
            self.lines.append("")
        if lines:
            self.gap = False
        self.lines += lines

    def done(self) -> list[str]:
        self.end_line()
        return self.lines


class Page(HTMLParser):
    """Feeds one page's tags and text into flows; ``text`` closes it and returns the result."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.flow = Flow()
        self.stack: list[tuple[str, Flow | None, list]] = []  # tag, the flow around it, rows of a table or numbers of a list
        self.open: Counter[str] = Counter()
        self.hidden = 0  # stack size at which a hidden element began, 0 for none

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            if not self.hidden:
                self.flow.end_line(forced=True)
            return
        if tag in BLOCKS:
            if self.open["p"] and tag != "option":
                self._end_open({"p"}, CELL | {"table"})
            if tag in IMPLIED_ENDS:
                self._end_open(*IMPLIED_ENDS[tag])
            self._new_block(tag)
        if tag in VOID:
            return
        self.open[tag] += 1
        outer = None
        if not self.hidden:
            if tag == "li" or tag in CELL or tag in ("blockquote", "dd"):
                outer, self.flow = self.flow, Flow()
            shown = dict(attrs) if attrs else {}
            self.stack.append((tag, outer, [shown]))
            if tag in HIDDEN or "hidden" in shown or (tag == "dialog" and "open" not in shown) or _INVISIBLE.search(shown.get("style") or ""):
                self.hidden = len(self.stack)
            if tag == "tr" and (table := self._nearest("table")):
                table.append([])
        else:
            self.stack.append((tag, None, []))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag(tag, [])
        elif self.open[tag]:
            self._end_open({tag}, set() if tag in CELL or tag in ("table", "tr", "thead", "tbody", "tfoot", "body", "html") else CELL | {"table"})

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if self.open["pre"] or self.open["textarea"]:
            first, *rest = data.replace("\r\n", "\n").split("\n")
            self.flow.line.append(first.replace(" ", "\x00").replace("\t", "\x00" * 4))
            for line in rest:
                self.flow.end_line(forced=bool(self.flow.line) or bool(self.flow.lines))
                self.flow.line.append(line.replace(" ", "\x00").replace("\t", "\x00" * 4))
        else:
            self.flow.line.append(data)

    def _new_block(self, tag: str) -> None:
        if not self.hidden:
            self.flow.end_line()
            self.flow.gap |= tag in SPACED and not (tag in ("ul", "ol") and self.open["li"])

    def _nearest(self, tag: str) -> list | None:
        return next((own for name, _, own in reversed(self.stack) if name == tag), None) if self.open[tag] else None

    def _end_open(self, tags: set[str], bounds: set[str]) -> None:
        """End the innermost open element of ``tags`` and all within it, unless one of ``bounds`` lies between."""
        if not any(self.open[t] for t in tags):
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] in tags:
                while len(self.stack) > i:
                    self._end_last()
                return
            if self.stack[i][0] in bounds:
                return

    def _end_last(self) -> None:
        tag, outer, own = self.stack.pop()
        self.open[tag] -= 1
        if self.hidden:
            visible = len(self.stack) < self.hidden
            if not visible:
                return
            self.hidden = 0
            if outer is None:
                return
        if outer is not None:
            lines, self.flow = self.flow.done(), outer
            if tag in CELL and tag != "caption" and (table := self._nearest("table")):
                if len(table) == 1:
                    table.append([])
                span = own[0].get("colspan") or "1"
                table[-1] += [lines, *[[]] * (min(int(span), 50) - 1 if span.isdecimal() else 0)]
            elif lines:
                outer.end_line()
                mark = self._mark(own[0]) if tag == "li" else "> " if tag == "blockquote" else "    " if tag == "dd" else ""
                if sum(self.open[t] for t in ("li", "blockquote", "dd")) < DEEPEST:
                    rest = mark if tag in ("blockquote", "dd") else " " * len(mark)
                    outer.add([((rest if i else mark) + line).rstrip() for i, line in enumerate(lines)])
                else:
                    outer.add([(mark + lines[0]).rstrip() if tag == "li" else lines[0], *lines[1:]])
        elif tag == "table":
            self.flow.end_line()
            self.flow.add(_aligned(own[1:]))
        if tag in BLOCKS:
            self._new_block(tag)

    def _mark(self, item: dict) -> str:
        """The bullet or the number of a list item."""
        for tag, _, own in reversed(self.stack):
            if tag in ("ul", "menu"):
                break
            if tag == "ol":
                given = item.get("value") or ("" if len(own) > 1 else own[0].get("start")) or ""
                own[1:] = [int(given) if given.isdecimal() and len(given) < 10 else own[1] + 1 if len(own) > 1 else 1]
                return f"{own[1]}. "
        return "- "

    def text(self) -> str:
        self.close()
        while self.stack:
            self._end_last()
        return "\n".join(self.flow.done()).strip("\n")


def _aligned(rows: list[list[list[str]]]) -> list[str]:
    """Lines of a table; a cell is a list of lines, and each column is as wide as its cells."""
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = max([widths[i], *(len(x) for x in cell if len(x) <= WIDEST)])
    lines = []
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            line = "  ".join((cell[k] if k < len(cell) else "").ljust(widths[i]) for i, cell in enumerate(row)).rstrip()
            lines.append(line)
    return lines


def page_text(html: str | None) -> str:
    """The visible text of one page; null and empty pages have none."""
    page = Page()
    page.feed(html or "")
    return page.text()


def extract_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """The visible text of every page, whole; see ``page_text``.

    Unclosed and stray tags are read as browsers do. Repeated keys give a row each; other
    columns are ignored.
    """

    def each(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = [page_text(h) for h in part.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=[key, "text", "n_chars"])

    return map_texts(pages.select(key, html), html, f"`{key}` {pages.schema[key].dataType.simpleString()}, text string, n_chars long", each)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable text of the crawled pages, as input for a training corpus."""
    return extract_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
