"""The HTML parse pass: one Arrow-batched Python stage per page table.

Pages are parsed on the executors with Python's standard ``html.parser`` into a light element tree
that follows the browser rules that matter for dirty markup:

* an open ``p`` ends at the next ``p``, at a block-level start tag, at its parent's end tag or at the
  end of input;
* an end tag closes every element opened after its matching start tag; a stray end tag is ignored;
* ``script`` and ``style`` content and comments are never text;
* entities are decoded in text and attribute values; void elements (``img``, ``br``, ...) never
  hold children.

Each pass returns only the fields a job asks for, as Arrow columns, so that every later step
(cleaning, filtering, exploding, joining) is a Catalyst expression. Passes never fail on cut-off or
malformed pages: a page that cannot be parsed at all gives empty results.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pageloom.session import ship_package

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# start tags that close an open paragraph (the HTML block-level set)
P_CLOSERS = frozenset(
    (
        "address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption "
        "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li listing main menu nav ol p plaintext "
        "pre section summary table ul xmp"
    ).split()
)
_BR = None  # marker stored among text chunks where a <br> occurs
_UNFINISHED_MARKUP = re.compile(r"<[A-Za-z/!?]")


class Element:
    __slots__ = ("tag", "attrs", "parent", "start", "end", "index")

    def __init__(self, tag: str, attrs: dict, parent: int, start: int, index: int):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.start = start
        self.end = -1
        self.index = index


class Document:
    """Elements in document order plus the text chunks they span."""

    def __init__(self) -> None:
        self.elements: list[Element] = []
        self.chunks: list = []

    def text(self, el: Element, br: str = "") -> str:
        end = el.end if el.end >= 0 else len(self.chunks)
        parts = self.chunks[el.start:end]
        if br:
            return "".join(br if c is _BR else c for c in parts)
        return "".join(c for c in parts if c is not _BR)

    def classes(self, el: Element) -> list[str]:
        return (el.attrs.get("class") or "").split()

    def descendants(self, el: Element) -> Iterable[Element]:
        """Elements inside el, in document order (they follow it contiguously by depth)."""
        i = el.index + 1
        n = len(self.elements)
        while i < n:
            cand = self.elements[i]
            if not self.is_ancestor(el.index, cand):
                break
            yield cand
            i += 1

    def is_ancestor(self, anc: int, el: Element) -> bool:
        p = el.parent
        while p >= 0:
            if p == anc:
                return True
            p = self.elements[p].parent
        return False


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.doc = Document()
        self.stack: list[int] = []
        self.open: Counter = Counter()  # open elements by tag, so that a tag that isn't open needs no search
        self.skip = 0  # inside script/style

    # -- tree building -------------------------------------------------
    def _close_to(self, pos: int) -> None:
        """Pop the stack down to (and including) stack position pos."""
        n = len(self.doc.chunks)
        while len(self.stack) > pos:
            idx = self.stack.pop()
            el = self.doc.elements[idx]
            el.end = n
            self.open[el.tag] -= 1
            if el.tag in ("script", "style"):
                self.skip = max(0, self.skip - 1)

    def _close_same(self, tags: tuple, bounds: tuple = ()) -> None:
        if not any(self.open[t] for t in tags):
            return
        for pos in range(len(self.stack) - 1, -1, -1):
            tag = self.doc.elements[self.stack[pos]].tag
            if tag in tags:
                self._close_to(pos)
                return
            if tag in bounds:
                return

    def handle_starttag(self, tag, attrs):
        tag = tag.lower()
        if tag in P_CLOSERS:
            self._close_same(("p",))
        if tag == "li":
            self._close_same(("li",), ("ul", "ol", "menu"))
        elif tag in ("dd", "dt"):
            self._close_same(("dd", "dt"), ("dl",))
        elif tag == "option":
            self._close_same(("option",), ("select", "datalist", "optgroup"))
        amap: dict = {}
        for k, v in attrs:
            k = k.lower()
            if k not in amap:
                amap[k] = "" if v is None else v
        parent = self.stack[-1] if self.stack else -1
        el = Element(tag, amap, parent, len(self.doc.chunks), len(self.doc.elements))
        self.doc.elements.append(el)
        if tag in VOID_TAGS:
            el.end = el.start
            if tag == "br":
                self.doc.chunks.append(_BR)
                el.end = el.start
            return
        self.stack.append(el.index)
        self.open[tag] += 1
        if tag in ("script", "style"):
            self.skip += 1

    def handle_startendtag(self, tag, attrs):
        # HTML ignores the self-closing flag on non-void elements
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._close_same((tag.lower(),))  # a stray end tag is ignored

    def handle_data(self, data):
        if self.skip or not data:
            return
        self.doc.chunks.append(data)

    def handle_comment(self, data):
        return

    def parse_marked_section(self, i, report=1):
        """Pages have no marked sections; like a browser, read one as a comment up to the next >."""
        end = self.rawdata.find(">", i + 3)
        return end + 1 if end >= 0 else -1

    def finish(self) -> Document:
        self._close_to(0)
        return self.doc


def parse_document(html: str | None) -> Document:
    """Parse a page into a Document; never raises on bad markup."""
    b = _Builder()
    if html:
        b.feed(html)
        # a page cut off inside a tag or comment leaves that markup unparsed; like a browser,
        # drop it rather than read it as text
        if _UNFINISHED_MARKUP.match(b.rawdata):
            b.rawdata = ""
        b.close()
    return b.finish()


# ---------------------------------------------------------------------------------------------
# CSS selectors: tag, #id, .class, compounds, descendant (space) and child (>) combinators
# ---------------------------------------------------------------------------------------------

_COMPOUND = re.compile(r"([A-Za-z][A-Za-z0-9-]*|\*)?((?:[#.][^\s#.>]+)*)")


def parse_selector(selector: str) -> list[tuple[str, dict]]:
    """Split a selector into compounds, each with the combinator that links it to the one before."""
    tokens = re.findall(r">|[^\s>]+", selector.strip())
    parts: list[tuple[str, dict]] = []
    comb = " "
    for tok in tokens:
        if tok == ">":
            comb = ">"
            continue
        m = _COMPOUND.fullmatch(tok)
        if not m:
            raise ValueError(f"unsupported selector part: {tok!r}")
        tag = (m.group(1) or "*").lower()
        ids, classes = [], []
        for kind, name in re.findall(r"([#.])([^#.]+)", m.group(2) or ""):
            (ids if kind == "#" else classes).append(name)
        parts.append((comb, {"tag": tag, "ids": ids, "classes": classes}))
        comb = " "
    if not parts:
        raise ValueError("empty selector")
    return parts


def _matches_compound(doc: Document, el: Element, comp: dict) -> bool:
    if comp["tag"] != "*" and el.tag != comp["tag"]:
        return False
    if comp["ids"] and any(el.attrs.get("id") != i for i in comp["ids"]):
        return False
    if comp["classes"]:
        cls = set(doc.classes(el))
        if any(c not in cls for c in comp["classes"]):
            return False
    return True


def _matches(doc: Document, el: Element, parts: list, i: int) -> bool:
    comb, comp = parts[i]
    if not _matches_compound(doc, el, comp):
        return False
    if i == 0:
        return True
    p = el.parent
    if comb == ">":
        return p >= 0 and _matches(doc, doc.elements[p], parts, i - 1)
    while p >= 0:
        if _matches(doc, doc.elements[p], parts, i - 1):
            return True
        p = doc.elements[p].parent
    return False


def select(doc: Document, selector: str | list, within: Element | None = None) -> list[Element]:
    """Distinct elements matching the selector, in document order (optionally inside one element)."""
    parts = parse_selector(selector) if isinstance(selector, str) else selector
    pool = doc.descendants(within) if within is not None else doc.elements
    return [el for el in pool if _matches(doc, el, parts, len(parts) - 1)]


# ---------------------------------------------------------------------------------------------
# Field extractors (one Python call per page)
# ---------------------------------------------------------------------------------------------


def page_record_fields(html: str | None) -> tuple:
    """Raw parts of a page record: div.text texts, p texts, first title, a hrefs, img srcs.

    Cleaning (ASCII stripping, whitespace collapsing, character deletion, lower-casing) is left to
    Catalyst expressions so that it stays inside whole-stage code generation.
    """
    doc = parse_document(html)
    div_texts, p_texts, hrefs, srcs = [], [], [], []
    title = None
    for el in doc.elements:
        tag = el.tag
        if tag == "div" and "text" in doc.classes(el):
            div_texts.append(doc.text(el))
        elif tag == "p":
            p_texts.append(doc.text(el))
        elif tag == "a":
            hrefs.append(el.attrs.get("href"))
        elif tag == "img":
            srcs.append(el.attrs.get("src"))
        elif tag == "title" and title is None:
            title = doc.text(el)
    return div_texts, p_texts, title, hrefs, srcs


def text_and_language(html: str | None) -> tuple:
    """A page's div.text and p texts, and the lang attribute of its first html tag ('' if missing)."""
    doc = parse_document(html)
    div_texts = [doc.text(el) for el in doc.elements if el.tag == "div" and "text" in doc.classes(el)]
    p_texts = [doc.text(el) for el in doc.elements if el.tag == "p"]
    return div_texts, p_texts, next((el.attrs.get("lang") or "" for el in doc.elements if el.tag == "html"), "")


def _attr_map(el: Element) -> list:
    """Attributes as map entries; an attribute without a value maps to ''."""
    return [(k, "" if v is None else v) for k, v in el.attrs.items()]


def find_fields(tag: str, attrs: dict, first: bool) -> Callable:
    """Elements by tag (case ignored) and attribute values; 'class' matches one of the classes."""
    tag = tag.lower()

    def run(html):
        doc = parse_document(html)
        out = []
        for el in doc.elements:
            if el.tag != tag:
                continue
            ok = True
            for k, v in attrs.items():
                k = k.lower()
                if k == "class":
                    if v not in doc.classes(el):
                        ok = False
                        break
                elif el.attrs.get(k) != ("" if v is None else v):
                    ok = False
                    break
            if ok:
                out.append({"text": doc.text(el), "attrs": _attr_map(el)})
                if first:
                    break
        return (out,)

    return run


def select_fields(selector: str) -> Callable:
    parts = parse_selector(selector)

    def run(html):
        doc = parse_document(html)
        return ([{"tag": el.tag, "text": doc.text(el), "attrs": _attr_map(el)} for el in select(doc, parts)],)

    return run


def href_fields(html: str | None) -> tuple:
    """Every element of any tag that has an href attribute, in document order."""
    doc = parse_document(html)
    out = []
    for el in doc.elements:
        if "href" in el.attrs:
            out.append({"tag": el.tag, "href": el.attrs["href"] or "", "text": doc.text(el)})
    return (out,)


def card_fields(html: str | None) -> tuple:
    """Listing cards: per div.tech-card, its h2 > a anchors and spans."""
    doc = parse_document(html)
    cards = []
    for el in doc.elements:
        if el.tag == "div" and "tech-card" in doc.classes(el):
            anchors, spans = [], []
            for d in doc.descendants(el):
                if d.tag == "a" and d.parent >= 0 and doc.elements[d.parent].tag == "h2":
                    anchors.append(d)
                elif d.tag == "span":
                    spans.append(d)
            valid = len(anchors) == 1 and len(spans) == 1
            cards.append({
                "valid": valid,
                "title": doc.text(anchors[0]) if valid else None,
                "url": anchors[0].attrs.get("href") if valid else None,
                "short": doc.text(spans[0]) if valid else None,
            })
    return (cards,)


def anchor_items_fields(selector: str) -> Callable:
    """(name, url) of every anchor matched by selector, e.g. 'dd.us_patent_issued a'."""
    parts = parse_selector(selector)

    def run(html):
        doc = parse_document(html)
        return ([{"name": doc.text(el), "url": el.attrs.get("href")} for el in select(doc, parts)],)

    return run


def option_fields(select_id: str) -> Callable:
    """Options of every select with the given id: (text, value) in order, including the first."""

    def run(html):
        doc = parse_document(html)
        menus = []
        for el in doc.elements:
            if el.tag == "select" and el.attrs.get("id") == select_id:
                opts = []
                for d in doc.descendants(el):
                    if d.tag == "option":
                        text = doc.text(d)
                        value = d.attrs.get("value")
                        opts.append({"text": text, "value": text if value is None else value})
                menus.append(opts)
        return (menus,)

    return run


def id_text_fields(ids: list[str]) -> Callable:
    """Text of the first element with each id, with <br> as a line break and outer space trimmed."""
    wanted = set(ids)

    def run(html):
        doc = parse_document(html)
        found: dict = {}
        for el in doc.elements:
            i = el.attrs.get("id")
            if i in wanted and i not in found:
                found[i] = doc.text(el, br="\n").strip()
        return (list(found.items()),)

    return run


# ---------------------------------------------------------------------------------------------
# The Spark side: one mapInArrow stage
# ---------------------------------------------------------------------------------------------


#: Html bytes parsed at a time. Element trees and results take many times a page's size.
PARSE_BYTES = 2_000_000


def slices(batch: pa.RecordBatch, column: str, most: int = PARSE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most that many bytes in a text column, or of one row with more."""
    start = held = 0
    for i, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if i > start and held + (size or 0) > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size or 0
    yield batch.slice(start)


def parse_pass(
    df: DataFrame,
    html_col: str,
    keep: list[str],
    extractor: Callable[[str | None], tuple],
    fields: list[T.StructField],
) -> DataFrame:
    """Run extractor over html_col in Arrow batches; output keep columns plus the extracted fields.

    Select and filter the input before calling this: Catalyst cannot push work through the Python
    stage. Batches are parsed and returned in small slices, so a task's memory doesn't grow with them.
    """
    in_schema = df.select(*keep).schema
    out_schema = T.StructType(list(in_schema.fields) + list(fields))
    field_names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = None
        for batch in (part for whole in batches for part in slices(whole, html_col)):
            if target is None:
                large = pa.types.is_large_string(batch.schema.field(html_col).type)
                target = to_arrow_schema(out_schema, prefers_large_types=large)
            htmls = batch.column(html_col).to_pylist()
            results = [extractor(h) for h in htmls]
            arrays = [batch.column(name) for name in keep]
            arrays = [a.cast(target.field(i).type) for i, a in enumerate(arrays)]
            for j, name in enumerate(field_names):
                ftype = target.field(len(keep) + j).type
                arrays.append(pa.array([r[j] for r in results], type=ftype))
            yield pa.RecordBatch.from_arrays(arrays, schema=target)

    ship_package(df.sparkSession)
    cols = list(dict.fromkeys(keep + [html_col]))
    return df.select(*cols).mapInArrow(run, out_schema)
