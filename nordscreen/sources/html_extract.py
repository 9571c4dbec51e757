"""Per-document HTML extraction for listing pages and statement payloads.

Spark's XPath functions fail on entities such as ``&nbsp;`` and skip empty
cells, so the pages are read with the standard library's ``html.parser``
inside ``mapInArrow``. Each payload is parsed once and every fact the jobs need
(cells, line items, values, units, and the reason a payload is unusable) is
emitted from that one pass; everything after this is plain Spark.

The module depends on the standard library and pyarrow only, so it can be
shipped to Python workers by value.
"""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
         "param", "source", "track", "wbr"}
_PERIOD = re.compile(r"^\d{4}-\d{2}$")
_DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


class Node:
    """An element with its attributes and child nodes (elements or strings)."""

    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def get(self, name, default=None):
        return self.attrs.get(name, default)

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def elements(self):
        return [c for c in self.children if isinstance(c, Node)]

    def text(self):
        parts = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def iter(self):
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.elements()))


# Open elements that a start tag ends within the same table.
_ENDS = {"td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th"), "tbody": ("thead", "tbody", "tr", "td", "th")}


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def _close_omitted(self, tag):
        """End the cell or row that a new one ends, where the page leaves out its end tag."""
        ended = _ENDS.get(tag, ())
        node, last = self.cur, None
        while node is not None and node.tag != "table":
            if node.tag in ended:
                last = node
            node = node.parent
        if last is not None:
            self.cur = last.parent

    def handle_starttag(self, tag, attrs):
        self._close_omitted(tag)
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in _VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.cur = node.parent

    def handle_data(self, data):
        kids = self.cur.children
        if kids and isinstance(kids[-1], str):
            kids[-1] = kids[-1] + data
        else:
            kids.append(data)


def parse_html(text: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(text)
    builder.close()
    return builder.root


def _find(root, pred):
    for node in root.iter():
        if pred(node):
            return node
    return None


# ---------------------------------------------------------------- listing pages

def _single_text(node):
    """Text of a node whose content is one text node, possibly wrapped in
    elements that each have exactly one child; otherwise None."""
    while True:
        if len(node.children) != 1:
            return None
        child = node.children[0]
        if isinstance(child, str):
            return child
        node = child


def listing_rows(html):
    """Rows of ``table#listedCompanies`` without the header row; each row is the
    list of its cell values without the last cell. None when there is no table."""
    root = parse_html(html)
    table = _find(root, lambda n: n.tag == "table" and n.get("id") == "listedCompanies")
    if table is None:
        return None
    rows = [n for n in table.iter() if n.tag == "tr"]
    out = []
    for tr in rows[1:]:
        cells = [c for c in tr.elements() if c.tag == "td"]
        out.append([_single_text(td) for td in cells[:-1]])
    return out


def listing_page_batches(batches):
    """``mapInArrow`` body: (url, fetched_at, html) -> (url, fetched_at, usable, rows)."""
    import pyarrow as pa

    for batch in batches:
        urls = batch.column("url").to_pylist()
        fetched = batch.column("fetched_at")
        htmls = batch.column("html").to_pylist()
        usable, rows = [], []
        for html in htmls:
            parsed = listing_rows(html) if html is not None else None
            usable.append(parsed is not None)
            rows.append(parsed or [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(urls, pa.string()), fetched, pa.array(usable, pa.bool_()),
             pa.array(rows, pa.list_(pa.list_(pa.string())))],
            names=["url", "fetched_at", "usable", "rows"])


LISTING_PAGE_SCHEMA = "url string, fetched_at timestamp, usable boolean, rows array<array<string>>"


# ----------------------------------------------------------- statement payloads

def _visible(node):
    return "display:none" not in (node.get("style") or "").replace(" ", "")


def _walk(container, prefix, visit, enter):
    """Walk children in document order, descending only into r_content
    containers. ``visit(node)`` is called for visible nodes whose id starts with
    ``prefix`` and does not end with 'padding'; ``enter(depth_change)`` marks
    the start and end of a container."""
    for child in container.elements():
        ident = child.get("id") or ""
        if "r_content" in child.classes():
            enter(child, True)
            _walk(child, prefix, visit, enter)
            enter(child, False)
        elif ident.startswith(prefix) and not ident.endswith("padding") and _visible(child):
            visit(child)


def parse_statement(payload):
    """Parse one statement payload.

    Returns a dict with 'reason' (None when usable), 'fye', 'currency',
    'periods' (texts of div#Year's children) and 'lines' (line_no, parent_no,
    label_id, title, has_data, values).
    """
    out = {"reason": None, "fye": None, "currency": None, "periods": None, "lines": None}
    if payload is None:
        out["reason"] = "payload is null"
        return out
    try:
        doc = json.loads(payload)
    except ValueError:
        out["reason"] = "payload is not JSON"
        return out
    html = doc.get("result") if isinstance(doc, dict) else None
    if not isinstance(html, str) or not html.strip():
        out["reason"] = "no result HTML"
        return out
    root = parse_html(html)
    left = _find(root, lambda n: n.tag == "div" and "left" in n.classes())
    label_root = None
    if left is not None:
        label_root = next((c for c in left.elements() if c.tag == "div"), None)
    if label_root is None:
        out["reason"] = "no left block"
        return out
    main = _find(root, lambda n: n.tag == "div" and "main" in n.classes())
    table = None
    if main is not None:
        table = _find(main, lambda n: n is not main and n.tag == "div" and "rf_table" in n.classes())
    if table is None:
        out["reason"] = "no rf_table"
        return out
    year = _find(table, lambda n: n.tag == "div" and n.get("id") == "Year")
    headers = [c.text() for c in year.elements()] if year is not None else []
    if not headers or not _PERIOD.match(headers[0]):
        out["reason"] = "no period header"
        return out
    units = _find(root, lambda n: n.get("id") == "unitsAndFiscalYear")
    if units is None:
        out["reason"] = "no units"
        return out
    fye = (units.get("fyenumber") or "").strip()
    out["fye"] = int(fye) if fye.isdigit() else None
    out["currency"] = units.get("currency")
    out["periods"] = headers

    lines = []
    parents = []  # stack of parent line numbers, one per open container
    last = [None]

    def visit_label(node):
        line_no = len(lines)
        parent = parents[-1] if parents and parents[-1] is not None else line_no
        first = next(iter(node.elements()), None)
        if first is None:
            title = node.text()
        elif "title" in first.attrs:
            title = first.get("title")
        else:
            title = first.text()
        ident = node.get("id")
        lines.append([line_no, parent, ident[len("label_"):] if ident.startswith("label_") else ident,
                      title, False, None])
        last[0] = line_no

    def enter_label(node, opening):
        if opening:
            parents.append(last[0])
        else:
            parents.pop()

    _walk(label_root, "label", visit_label, enter_label)

    cursor = [0]
    failed = [False]

    def visit_data(node):
        if failed[0]:
            return
        ident = node.get("id")
        key = ident[len("data_"):] if ident.startswith("data_") else ident
        j = cursor[0]
        while j < len(lines) and lines[j][2] != key:
            j += 1
        if j >= len(lines):
            failed[0] = True
            return
        values = []
        for cell in node.elements():
            raw = cell.get("rawvalue")
            raw = raw.strip() if raw is not None else ""
            values.append(float(raw) if _DECIMAL.match(raw) else None)
        lines[j][4] = True
        lines[j][5] = values
        cursor[0] = j + 1

    _walk(table, "data", visit_data, lambda node, opening: None)
    if failed[0]:
        out["reason"] = "data row without label"
        return out
    out["lines"] = lines
    return out


STATEMENT_SCHEMA = (
    "ticker string, statement string, fetched_at timestamp, reason string, "
    "fiscal_year_end int, currency string, periods array<string>, "
    "lines array<struct<line_no:int, parent_no:int, label_id:string, title:string, "
    "has_data:boolean, values:array<double>>>"
)


def statement_batches(batches):
    """``mapInArrow`` body: (ticker, statement, fetched_at, payload) -> parsed facts."""
    import pyarrow as pa

    line_type = pa.struct([("line_no", pa.int32()), ("parent_no", pa.int32()),
                           ("label_id", pa.string()), ("title", pa.string()),
                           ("has_data", pa.bool_()), ("values", pa.list_(pa.float64()))])
    for batch in batches:
        payloads = batch.column("payload").to_pylist()
        reasons, fyes, curs, periods, lines = [], [], [], [], []
        for payload in payloads:
            res = parse_statement(payload)
            reasons.append(res["reason"])
            fyes.append(res["fye"])
            curs.append(res["currency"])
            periods.append(res["periods"])
            lines.append(None if res["lines"] is None else [
                {"line_no": a, "parent_no": b, "label_id": c, "title": d, "has_data": e, "values": f}
                for a, b, c, d, e, f in res["lines"]])
        yield pa.RecordBatch.from_arrays(
            [batch.column("ticker"), batch.column("statement"), batch.column("fetched_at"),
             pa.array(reasons, pa.string()), pa.array(fyes, pa.int32()), pa.array(curs, pa.string()),
             pa.array(periods, pa.list_(pa.string())), pa.array(lines, pa.list_(line_type))],
            names=["ticker", "statement", "fetched_at", "reason", "fiscal_year_end", "currency",
                   "periods", "lines"])
