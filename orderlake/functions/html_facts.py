"""Per-page HTML reading: the one step that runs as Python on executors.

Spark has no HTML parser (``xpath`` needs well-formed XML), so each captured
page goes once through the standard library's ``html.parser`` inside an
Arrow-batched ``mapInArrow`` task.  The helper builds a light element tree and
returns *raw text facts* only: anchors, heading text, candidate contact links,
the body text and the raw fields of each item row.  Stripping, regular
expressions, fallbacks and casts are done afterwards as Spark column
expressions (see :mod:`orderlake.operators.extraction`).

Tree rules follow what a browser would build for these pages: tag and
attribute names are case-insensitive, the first of two equal attributes wins,
character references are decoded, void elements take no children, a stray end
tag is ignored, an end tag closes every element opened after its match, a
block start tag closes an open paragraph and a list item closes the open one,
and a page cut short closes its open elements at the end (a tag cut off
mid-way is dropped).
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa

#: Pages whose trees and texts a task holds at a time.
PAGES_AT_ONCE = 256

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "start", "end", "hidden")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.start = 0
        self.end = 0
        self.hidden = False


# Start tags that close an open <p> (HTML's "close a p element" rule).
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li listing main menu nav ol p "
    "plaintext pre search section summary table ul xmp dd dt".split()
)
# Elements that bound the search for an open <p> ("button scope").
P_SCOPE = frozenset("html table td th caption marquee object applet template button".split())
# Elements that bound the search for an open <li>/<dd>/<dt> (special, but not
# address, div or p).
ITEM_SCOPE = frozenset(
    "html body table td th caption ul ol dl section article nav aside header footer main "
    "form fieldset button template".split()
)


# Tags as nearly all pages write them; the parser's own rules read the others.
PLAIN_ATTRIBUTE = re.compile(r'[ \n]+([a-z][a-z0-9-]*)="([^"&<>]*)"')
PLAIN_START = re.compile(r'<([a-z][a-z0-9]*)((?:[ \n]+[a-z][a-z0-9-]*="[^"&<>]*")*)>')
PLAIN_END = re.compile(r"</([a-z][a-z0-9]*)>")
# Elements whose content may not be markup, which the parser must know of.
RAW_TEXT = frozenset("script style textarea title xmp iframe noembed noframes noscript plaintext".split())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def updatepos(self, i, j):
        """Keep no line numbers, which nothing here asks for."""
        return j

    def parse_starttag(self, i):
        plain = PLAIN_START.match(self.rawdata, i)
        if plain is None or plain[1] in RAW_TEXT:
            return super().parse_starttag(i)
        self.handle_starttag(plain[1], PLAIN_ATTRIBUTE.findall(plain[2]) if plain[2] else ())
        return plain.end()

    def parse_endtag(self, i):
        plain = PLAIN_END.match(self.rawdata, i) if self.cdata_elem is None else None
        if plain is None:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1])
        return plain.end()

    def parse_marked_section(self, i, report=1):
        """Read sections such as ``<![name[ ... ]]>`` as comments, as browsers do."""
        return self.parse_bogus_comment(i, 0)

    def _close_open(self, tags, scope):
        """Close the nearest open element named in ``tags`` unless ``scope`` blocks it."""
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in tags:
                del self.stack[i:]
                return
            if t in scope:
                return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._close_open(("p",), P_SCOPE)
        if tag == "li":
            self._close_open(("li",), ITEM_SCOPE)
        elif tag in ("dd", "dt"):
            self._close_open(("dd", "dt"), ITEM_SCOPE)
        first: dict = {}
        for name, value in attrs:
            if name not in first:
                first[name] = "" if value is None else value
        node = Element(tag, first, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        # "<div/>" opens a div in HTML; only void elements are self-closing.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def _drop_cut_tag(html: str) -> str:
    """Drop a tag that the capture cut off before its closing '>'."""
    lt = html.rfind("<")
    if lt >= 0 and html.find(">", lt) < 0 and lt + 1 < len(html):
        nxt = html[lt + 1]
        if nxt.isalpha() or nxt in "/!?":
            return html[:lt]
    return html


def _is_hidden_here(node: Element) -> bool:
    if "hidden" in node.attrs:
        return True
    style = node.attrs.get("style")
    if style:
        compact = "".join(style.lower().split())
        if "display:none" in compact:
            return True
    return False


class Page:
    """An element tree plus the document text with per-element offsets."""

    def __init__(self, html: str):
        builder = _TreeBuilder()
        builder.feed(_drop_cut_tag(html))
        builder.close()
        self.root = builder.root
        self.elements: list[Element] = []  # document (pre-)order
        chunks: list[str] = []
        pos = 0
        # Iterative pre-order walk that records each element's text span.
        stack: list = [(self.root, False)]
        while stack:
            node, closing = stack.pop()
            if closing:
                node.end = pos
                continue
            if isinstance(node, str):
                chunks.append(node)
                pos += len(node)
                continue
            node.start = pos
            node.hidden = _is_hidden_here(node) or (
                node.parent is not None and node.parent.hidden
            )
            if node is not self.root:
                self.elements.append(node)
            stack.append((node, True))
            for child in reversed(node.children):
                stack.append((child, False))
        self.text = "".join(chunks)

    def release(self) -> None:
        """Cut the links from elements to their parents, so that the tree is freed at once and not by a later garbage collection."""
        for el in self.elements:
            el.parent = None

    def text_of(self, node: Element) -> str:
        return self.text[node.start:node.end]

    def descendants(self, node: Element):
        """Elements under ``node`` in document order (``node`` excluded)."""
        stack = [c for c in reversed(node.children) if not isinstance(c, str)]
        while stack:
            el = stack.pop()
            yield el
            stack.extend(c for c in reversed(el.children) if not isinstance(c, str))

    def first(self, pred, within: Element | None = None):
        items = self.elements if within is None else self.descendants(within)
        for el in items:
            if pred(el):
                return el
        return None


# ---------------------------------------------------------------- predicates
def _test_id(el: Element) -> str | None:
    return el.attrs.get("data-test-id")


def _class_attr(el: Element) -> str:
    return el.attrs.get("class", "")


def _class_tokens(el: Element) -> list[str]:
    return _class_attr(el).split()


def is_item_row(el: Element) -> bool:
    if _test_id(el) == "order-item" or el.attrs.get("data-testid") == "order-item":
        return True
    cls = _class_attr(el)
    return "order-item" in cls or "OrderItem" in cls


def _is_product_name(el):
    return (_test_id(el) == "product-name" or "product-name" in _class_tokens(el)
            or el.tag in ("h3", "h4", "strong"))


def _field_matcher(word: str):
    def pred(el):
        return _test_id(el) == word or word in _class_attr(el)
    return pred


def _is_price(el):
    return _test_id(el) == "unit-price" or "price" in _class_attr(el)


def _is_qty(el):
    return (_test_id(el) == "qty" or "qty" in _class_tokens(el)
            or "quantity" in _class_attr(el))


def _is_total(el):
    return _test_id(el) == "total" or "total" in _class_attr(el)


ITEM_FIELDS = (
    ("product_name", _is_product_name),
    ("brand_text", _field_matcher("brand")),
    ("category", _field_matcher("category")),
    ("weight_text", _field_matcher("weight")),
    ("price_text", _is_price),
    ("qty_text", _is_qty),
    ("total_text", _is_total),
)


# ------------------------------------------------------------- page readers
def order_links(html: str | None) -> list[str] | None:
    """``href`` of every ``a`` whose href contains '/orders/', in document order."""
    if html is None:
        return None
    page = Page(html)
    links = [el.attrs["href"] for el in page.elements
             if el.tag == "a" and "href" in el.attrs and "/orders/" in el.attrs["href"]]
    page.release()
    return links


def _first_link(page: Page, scheme: str) -> str | None:
    el = page.first(lambda e: e.tag == "a" and not e.hidden
                    and e.attrs.get("href", "").startswith(scheme)
                    and "href" in e.attrs)
    return None if el is None else el.attrs["href"]


def _label_element(page: Page, label: str) -> Element | None:
    """Innermost visible element whose stripped text is the label, first in order."""
    text = page.text
    matches = [el for el in page.elements
               if not el.hidden and text.find(label, el.start, el.end) >= 0
               and page.text_of(el).strip() == label]
    if not matches:
        return None
    match_set = set(map(id, matches))
    for el in matches:
        if not any(id(d) in match_set for d in page.descendants(el)):
            return el
    return matches[-1]


def _next_sibling_element(el: Element) -> Element | None:
    parent = el.parent
    if parent is None:
        return None
    seen = False
    for child in parent.children:
        if child is el:
            seen = True
        elif seen and not isinstance(child, str):
            return child
    return None


def detail_facts(html: str | None, label: str, value_id: str) -> dict:
    """Raw facts of one order page; every text is unstripped."""
    page = Page(html)
    h1 = page.first(lambda e: e.tag == "h1")
    name = page.first(lambda e: _test_id(e) == "dc-name" or e.tag == "h2")
    body = page.first(lambda e: e.tag == "body")
    label_el = _label_element(page, label)
    value_el = page.first(lambda e: _test_id(e) == value_id)
    sibling = _next_sibling_element(label_el) if label_el is not None else None
    items = []
    pos = 0
    for row in page.elements:
        if not is_item_row(row):
            continue
        pos += 1
        rec = {"item_pos": pos}
        for field, pred in ITEM_FIELDS:
            el = page.first(pred, within=row)
            rec[field] = "" if el is None else page.text_of(el)
        items.append(rec)
    facts = {
        "heading": None if h1 is None else page.text_of(h1),
        "name_text": None if name is None else page.text_of(name),
        "tel_href": _first_link(page, "tel:"),
        "mailto_href": _first_link(page, "mailto:"),
        "body_text": page.text if body is None else page.text_of(body),
        "label_found": label_el is not None,
        "id_value_text": None if value_el is None else page.text_of(value_el),
        "label_sibling_text": None if sibling is None else page.text_of(sibling),
        "items": items,
        "parse_error": None,
    }
    page.release()
    return facts


ITEM_TYPE = pa.struct([("item_pos", pa.int32())] + [(f, pa.string()) for f, _ in ITEM_FIELDS])

FACT_FIELDS = [
    ("heading", pa.string()),
    ("name_text", pa.string()),
    ("tel_href", pa.string()),
    ("mailto_href", pa.string()),
    ("body_text", pa.string()),
    ("label_found", pa.bool_()),
    ("id_value_text", pa.string()),
    ("label_sibling_text", pa.string()),
    ("items", pa.list_(ITEM_TYPE)),
    ("parse_error", pa.string()),
]

FACTS_DDL = (
    "heading string, name_text string, tel_href string, mailto_href string, "
    "body_text string, label_found boolean, id_value_text string, "
    "label_sibling_text string, items array<struct<item_pos:int, product_name:string, "
    "brand_text:string, category:string, weight_text:string, price_text:string, "
    "qty_text:string, total_text:string>>, parse_error string"
)


def _empty_facts(error: str) -> dict:
    return {"heading": None, "name_text": None, "tel_href": None, "mailto_href": None,
            "body_text": None, "label_found": False, "id_value_text": None,
            "label_sibling_text": None, "items": [], "parse_error": error}


def _slices(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(at, PAGES_AT_ONCE)


def detail_facts_batches(batches, keep: list[str], label: str, value_id: str):
    """``mapInArrow`` body: pass ``keep`` columns through, add the page facts."""
    for batch in _slices(batches):
        htmls = batch.column("html").to_pylist()
        facts = []
        for html in htmls:
            try:
                facts.append(detail_facts(html, label, value_id))
            except Exception as exc:  # a malformed page must not fail the task
                facts.append(_empty_facts(f"{type(exc).__name__}: {exc}"[:500]))
        arrays = [batch.column(k) for k in keep]
        names = list(keep)
        for field, typ in FACT_FIELDS:
            arrays.append(pa.array([f[field] for f in facts], type=typ))
            names.append(field)
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def link_batches(batches, keep: list[str]):
    """``mapInArrow`` body for list pages: pass ``keep`` through, add ``hrefs``."""
    for batch in _slices(batches):
        out = []
        for html in batch.column("html").to_pylist():
            try:
                out.append(order_links(html))
            except Exception:
                out.append([])
        arrays = [batch.column(k) for k in keep] + [pa.array(out, type=pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(arrays, names=list(keep) + ["hrefs"])
