"""The visible text of web pages, laid out much as a browser would show it.

Tags become a tree, with the end tags that HTML lets authors leave out. The
tree is rendered by the display rules of its elements: blocks stand on lines of
their own, list items are marked and indented, and table cells form columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript noframes noembed title iframe object audio video canvas select datalist annotation annotation-xml".split())

#: Elements that hold only text, up to their own end tag; character references count in the second kind.
_RAW = frozenset("script style iframe noframes noembed xmp".split())
_ONLY_TEXT = _RAW | {"title", "textarea"}

#: Blocks with an empty line around them, and blocks that only start a line of their own.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure hr".split())
BLOCKS = SPACED | frozenset("html body div section article aside header footer nav main address form fieldset li dt dd figcaption details summary legend center caption tr td th thead tbody tfoot textarea".split())

#: Open elements that a start tag ends, and the elements that the search for them doesn't leave.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}

#: Elements that end where anything begins, text included, that can't stand in them.
HOLDS = {"head": frozenset("base link meta noframes noscript script style template title".split()), "colgroup": frozenset({"col", "template"})}
_IN_PARAGRAPH = BLOCKS - {"html", "body", "td", "th", "tr", "thead", "tbody", "tfoot", "caption", "textarea"}

#: Where parts of a table stand. A start tag ends what is open inside the nearest of these.
ROW_GROUPS = frozenset({"thead", "tbody", "tfoot"})
_PLACES = dict.fromkeys(("td", "th"), ROW_GROUPS | {"table", "tr"}) | {"tr": ROW_GROUPS | {"table"}} | dict.fromkeys(ROW_GROUPS, frozenset({"table"}))

#: Drawings and formulas, their parts that hold HTML, and the HTML elements that end them elsewhere.
FOREIGN = frozenset({"svg", "math"})
_HOLDS_HTML = frozenset("foreignobject desc title mi mo mn ms mtext annotation-xml".split())
_ENDS_FOREIGN = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)

#: Parts of a drawing that are only shown where others refer to them, or never.
_NOT_DRAWN = frozenset("defs symbol clippath mask marker pattern lineargradient radialgradient desc metadata".split())

#: Elements nested deeper become children of the element at this depth.
DEEPEST = 200

#: Cells up to this width are padded, so one long cell doesn't widen every row.
WIDEST_CELL = 40

#: Blank places that spans make in a table: a few in any table, and more with its number of cells.
_SPANNED, _SPANNED_PER_CELL = 1000, 20

_NOT_DISPLAYED = re.compile(r"(?<![\w-])display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(visible|hidden|collapse)", re.I)
_SPACES = re.compile(r"[ \t\n\r\f]+")

_MARKUP = re.compile(r"<(?:(/?)([a-zA-Z][^ \t\n\r\f/>]*+)|(!--)|[!?/])")
_COMMENT_END = re.compile("--!?>")
_ATTRIBUTE = re.compile(
    r"""[ \t\n\r\f/]*+(?:([^ \t\n\r\f/>][^ \t\n\r\f/>=]*+)(?:[ \t\n\r\f]*+=[ \t\n\r\f]*+(?:"([^"]*+)"|'([^']*+)'|([^ \t\n\r\f>]*+)))?+)?+"""
)


class Element:
    __slots__ = ("tag", "parts", "attributes", "seen")

    def __init__(self, tag: str, attributes: dict[str, str], seen: bool = True):
        """``seen`` says whether the text around the element is visible, which its own style may change."""
        self.tag, self.attributes, self.parts = tag, attributes, []
        own = _VISIBILITY.findall(attributes.get("style", ""))
        self.seen = own[-1].lower() == "visible" if own else seen

    def displayed(self) -> bool:
        """Whether the element takes part in the page: not of a hidden kind and not removed by its own attributes."""
        own = self.attributes
        return self.tag not in HIDDEN and "hidden" not in own and not _NOT_DISPLAYED.search(own.get("style", ""))


def _attributes(html: str, at: int) -> tuple[dict[str, str], int, bool]:
    """Attributes of a start tag from ``at`` on, where the tag ends, and whether a slash ends it."""
    own: dict[str, str] = {}
    while (found := _ATTRIBUTE.match(html, at))[1]:
        own.setdefault(found[1].lower(), unescape(found[2] or found[3] or found[4] or ""))
        at = found.end()
    return own, found.end(), found[0].endswith("/")


class TreeBuilder:
    """Builds the element tree of a page, reading each character a fixed number of times at most."""

    def __init__(self) -> None:
        self.open = [Element("html", {})]

    def read(self, html: str) -> Element:
        """The root of the page's tree. A comment without end hides the rest of the page; a tag without end is text."""
        at = 0
        while found := _MARKUP.search(html, at):
            self._text(unescape(html[at : found.start()]))
            tag = (found[2] or "").lower()
            if found[3]:
                # The dashes that begin a comment may also end it.
                end = _COMMENT_END.search(html, found.end() - 2)
                at = end.end() if end else len(html)
            elif not tag:
                at = html.find(">", found.end() - 1) + 1 or len(html)
            else:
                own, end, slash = _attributes(html, found.end())
                if end == len(html):
                    at = found.start()
                    break
                at = end + 1
                if found[1]:
                    self._end(tag)
                else:
                    at = self._begin(tag, own, slash, html, at)
        self._text(unescape(html[at:]))
        return self.open[0]

    def _begin(self, tag: str, attributes: dict[str, str], slash: bool, html: str, at: int) -> int:
        """Add an element; if it holds only text, add that too. Returns where to read on."""
        element = self._start(tag, attributes)
        around = next((e.tag for e in reversed(self.open) if e is not element and (e.tag in FOREIGN or e.tag in _HOLDS_HTML)), "")
        if tag in FOREIGN or around in FOREIGN:
            # A slash ends an element only in drawings and formulas.
            if slash and self.open[-1] is element:
                self.open.pop()
        elif tag in _ONLY_TEXT:
            end = re.compile(rf"</{tag}(?=[ \t\n\r\f/>])", re.I).search(html, at)
            text = html[at : end.start() if end else len(html)]
            if element.seen:
                element.parts.append(text if tag in _RAW else unescape(text))
            return end.start() if end else len(html)
        return at

    def _close(self, tags: set[str], inside: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in inside:
                return

    def _leave(self, tag: str = "") -> None:
        """End the current element if it can't hold such an element, or text."""
        if tag not in HOLDS.get(self.open[-1].tag, {tag}):
            self.open.pop()

    def _start(self, tag: str, attributes: dict[str, str]) -> Element:
        if tag == "html":
            return self.open[0]
        self._leave(tag)
        if tag in _ENDS_FOREIGN:
            self._close(FOREIGN, _HOLDS_HTML)
        if tag in _IN_PARAGRAPH:
            self._close({"p"}, {"td", "th", "li", "div", "table", "button"})
        if tag in ENDS:
            self._close(*ENDS[tag])
        if tag in _PLACES:
            self._place(tag)
        element = Element(tag, attributes, self.open[-1].seen)
        # A form between the parts of a table holds none of them.
        empty = tag in VOID or tag == "form" and self.open[-1].tag in _PLACES["td"]
        self.open[-1].parts.append(element)
        if not empty and len(self.open) < DEEPEST:
            self.open.append(element)
        return element

    def _place(self, tag: str) -> None:
        """Go back to where this part of a table stands, and start the row if a cell has none."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in _PLACES[tag]:
                del self.open[i + 1 :]
                if tag in ("td", "th") and self.open[i].tag != "tr":
                    row = Element("tr", {}, self.open[i].seen)
                    self.open[i].parts.append(row)
                    self.open.append(row)
                return

    def _end(self, tag: str) -> None:
        self._close({tag}, {"td", "th", "table"} - {tag} if tag not in ("tr", "tbody", "thead", "tfoot", "table") else {"table"} - {tag})

    def _text(self, data: str) -> None:
        if _SPACES.sub("", data):
            self._leave()
        if data and self.open[-1].seen:
            self.open[-1].parts.append(data)


class _Lines:
    """Text under construction: finished lines, and a current one whose white space collapses."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.now: list[str] = []
        self.wanted = False

    def text(self, data: str) -> None:
        data = _SPACES.sub(" ", data)
        if data.startswith(" ") and (not self.now or self.now[-1].endswith(" ")):
            data = data[1:]
        if data:
            self.now.append(data)

    def end_line(self, blank: bool = False) -> None:
        if line := "".join(self.now).rstrip(" "):
            self._add([line])
        self.now = []
        self.wanted |= blank

    def lines(self, lines: list[str]) -> None:
        self.end_line()
        if lines:
            self._add(lines)

    def _add(self, lines: list[str]) -> None:
        if self.wanted and self.done:
            self.done.append("")
        self.wanted = False
        self.done.extend(lines)


def _rows(table: Element) -> Iterator[tuple[Element, Element]]:
    """Rows of a table, each after the row group (or table) that it stands in."""
    for part in table.parts:
        if isinstance(part, Element) and part.displayed():
            if part.tag == "tr":
                yield table, part
            elif part.tag in ROW_GROUPS:
                yield from _rows(part)


def _outside_rows(table: Element) -> Iterator[Element | str]:
    """What stands in a table or its row groups but in no row."""
    for part in table.parts:
        if isinstance(part, str) or part.tag != "tr" and part.tag not in ROW_GROUPS:
            yield part
        elif part.tag in ROW_GROUPS and part.displayed():
            yield from _outside_rows(part)


def _number(element: Element, name: str, default: int) -> int:
    """A whole number of up to six digits from an attribute."""
    value = element.attributes.get(name, "").strip()
    return int(value) if re.fullmatch("-?[0-9]{1,6}", value) else default


def _table(table: Element) -> list[str]:
    """Rows of a table with their cells in columns; whatever else stands in it comes first, as browsers show it.

    Cells keep free the columns that they span, and those below them in the rows
    of their row group that they span.
    """
    first = _Lines()
    for part in _outside_rows(table):
        _render(part, first)
    first.end_line()
    found = list(_rows(table))
    room = _SPANNED + _SPANNED_PER_CELL * sum(len(row.parts) for _, row in found)
    rows, taken, group = [], {}, None
    for n, (own_group, row) in enumerate(found):
        if own_group is not group:
            taken, group = {}, own_group
        cells: list[list[str]] = []
        for part in row.parts:
            own = _Lines()
            _render(part, own)
            own.end_line()
            is_cell = isinstance(part, Element) and part.tag in ("td", "th") and part.displayed()
            if not is_cell and not own.done:
                continue
            while taken.get(len(cells), 0) > n and room > 0:
                cells.append([])
                room -= 1
            place = len(cells)
            cells.append(own.done)
            if is_cell:
                blank = max(0, min(_number(part, "colspan", 1), 100, room) - 1)
                cells += [[]] * blank
                room -= blank
                if (height := _number(part, "rowspan", 1)) != 1:
                    taken |= dict.fromkeys(range(place, len(cells)), n + height if height > 0 else len(found))
        rows.append(cells)
    widths = [min(WIDEST_CELL, max((len(line) for row in rows if i < len(row) for line in row[i]), default=0)) for i in range(max(map(len, rows), default=0))]
    lines = first.done
    for row in rows:
        for i in range(max(map(len, row), default=0)):
            line = "  ".join((cell[i] if i < len(cell) else "").ljust(width) for cell, width in zip(row, widths))
            lines.append(line.rstrip())
    return lines


def _drawn(part: Element, out: _Lines) -> None:
    """The texts of a drawing, each on a line of its own."""
    for child in part.parts:
        if isinstance(child, str) or child.tag in _NOT_DRAWN or not child.displayed():
            continue
        if child.tag in ("text", "foreignobject"):
            out.end_line()
            _render(child, out)
            out.end_line()
        else:
            _drawn(child, out)


def _render(part: Element | str, out: _Lines) -> None:
    if isinstance(part, str):
        out.text(part)
        return
    if not part.displayed():
        return
    tag = part.tag
    if tag == "br":
        line = "".join(out.now)
        out.end_line()
        if not line and out.done and out.done[-1]:
            out.done.append("")
        return
    if tag == "svg":
        _drawn(part, out)
        return
    if tag not in BLOCKS:
        for child in part.parts:
            _render(child, out)
        return
    spaced = tag in SPACED
    out.end_line(spaced)
    if tag == "table":
        out.lines(_table(part))
    elif tag in ("pre", "textarea"):
        out.lines(_plain(part).strip("\n").split("\n"))
    elif tag in ("ul", "ol"):
        number = _number(part, "start", 1) - 1
        for child in part.parts:
            own = _Lines()
            _render(child, own)
            own.end_line()
            if own.done:
                number = _number(child, "value", number + 1) if isinstance(child, Element) else number + 1
                mark = "- " if tag == "ul" else f"{number}. "
                out.lines([(mark if i == 0 else " " * len(mark) * bool(line)) + line for i, line in enumerate(own.done)])
    elif tag in ("blockquote", "dd"):
        own = _Lines()
        for child in part.parts:
            _render(child, own)
        own.end_line()
        out.lines(["  " * bool(line) + line for line in own.done])
    else:
        for child in part.parts:
            _render(child, out)
    out.end_line(spaced)


def _plain(element: Element) -> str:
    """Text with its own white space, as in preformatted blocks."""
    return "".join(p if isinstance(p, str) else "\n" if p.tag == "br" else _plain(p) if p.displayed() else "" for p in element.parts)


def visible_text(html: str) -> str:
    """All visible text of a page, line by line."""
    root = TreeBuilder().read(html)
    out = _Lines()
    for part in root.parts:
        _render(part, out)
    out.end_line()
    return "\n".join(out.done)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [visible_text(x) if x else x for x in batch["html"].to_pylist()]
        yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())})


def extract_text(pages: DataFrame) -> DataFrame:
    """The visible text of pages (page_id, url, html), a row per page: page_id, url, text, n_chars.

    Text that isn't HTML is kept as one line. Null pages have a null text and
    no characters, empty ones an empty text. Other columns are not read.
    """
    page = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    id_type = page.schema["page_id"].dataType.simpleString()
    return page.mapInArrow(_extract, f"page_id {id_type}, url string, text string").withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))
