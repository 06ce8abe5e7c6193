"""HTML extraction helpers run per page inside Arrow functions.

Spark has no HTML parser, so each page is parsed with Python's standard
``html.parser`` in an Arrow function; Spark spreads the pages over tasks and
explodes the per-page lists into rows. The parser keeps a stack of open
elements and tolerates the broken markup that real pages carry: unclosed
tags are closed by their parent's end tag, void elements never open, and the
content of ``script`` and ``style`` is not text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW_TEXT = {"script", "style"}
# Elements whose start closes an open element of the same name, as browsers do ('<p>a<p>b' is two paragraphs).
SELF_CLOSING_SIBLINGS = {"p", "li", "option", "tr", "td", "th", "dt", "dd"}
SCOPE_BOUNDARIES = {"div", "article", "section", "ul", "ol", "table", "body", "nav", "main", "aside", "header", "footer"}


# Elements that run on with the text around them; any other element starts a new word.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr"}


class _Node:
    """An element with its child elements and pieces of text in document order."""

    __slots__ = ("tag", "classes", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.classes = set((attrs.get("class") or "").split())
        self.children: list[_Node | str] = []

    def all_text(self) -> str:
        """The text inside the element in document order, whitespace collapsed."""
        parts = []
        waiting = list(reversed(self.children))
        while waiting:
            item = waiting.pop()
            if isinstance(item, str):
                parts.append(item)
            elif item.tag in INLINE:
                waiting.extend(reversed(item.children))
            else:
                waiting.extend([" ", *reversed(item.children), " "])
        return " ".join("".join(parts).split())

    def iter(self):
        """Every element inside this one in document order; pages may nest deeper than Python can recurse."""
        waiting = [c for c in reversed(self.children) if isinstance(c, _Node)]
        while waiting:
            node = waiting.pop()
            yield node
            waiting.extend(c for c in reversed(node.children) if isinstance(c, _Node))

    def matches(self, tag: str, cls: str | None) -> bool:
        return self.tag == tag and (cls is None or cls in self.classes)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in SELF_CLOSING_SIBLINGS:
            for i in range(len(self.stack) - 1, 0, -1):
                if self.stack[i].tag == tag:
                    del self.stack[i:]
                    break
                if self.stack[i].tag in SCOPE_BOUNDARIES:
                    break
        node = _Node(tag, {k: (v or "") for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(_Node(tag, {k: (v or "") for k, v in attrs}))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self.stack[-1].tag not in RAW_TEXT:
            self.stack[-1].children.append(data)


def parse(html: str | None) -> _Node:
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


def _selector(spec: str) -> tuple[str, str | None]:
    """'div.quote' → ('div', 'quote'); 'nav' → ('nav', None)."""
    tag, _, cls = spec.partition(".")
    return tag.lower(), (cls or None)


def find_all(node: _Node, spec: str) -> list[_Node]:
    tag, cls = _selector(spec)
    return [n for n in node.iter() if n.matches(tag, cls)]


def find_first(node: _Node, spec: str) -> _Node | None:
    tag, cls = _selector(spec)
    return next((n for n in node.iter() if n.matches(tag, cls)), None)


def page_links(html: str | None, base_url: str | None, within: str) -> list[dict]:
    """(title, href, link) of every anchor with an href inside an element matching ``within``."""
    out, seen = [], set()
    for block in find_all(parse(html), within):
        for a in find_all(block, "a"):
            if "href" not in a.attrs or id(a) in seen:
                continue
            seen.add(id(a))
            href = a.attrs["href"].strip()
            out.append({"title": a.all_text(), "href": href,
                        "link": urljoin(base_url, href) if base_url else href})
    return out


def page_records(html: str | None, block: str, fields: dict[str, str], list_field: tuple[str, str]) -> list[dict]:
    """One record per ``block``: the text of the first match of each field selector and a list of texts.

    Blocks that lack one of ``fields`` are skipped.
    """
    name, spec = list_field
    records = []
    for b in find_all(parse(html), block):
        hits = {field: find_first(b, fspec) for field, fspec in fields.items()}
        if None in hits.values():
            continue
        rec = {field: node.all_text() for field, node in hits.items()}
        rec[name] = [n.all_text() for n in find_all(b, spec)]
        records.append(rec)
    return records


LINK_TYPE = ArrayType(StructType([StructField("title", StringType()), StructField("href", StringType()),
                                  StructField("link", StringType())]))


#: Pages that a task holds as Python objects at a time; an Arrow batch may bring thousands.
PAGES_AT_ONCE = 32


def in_small_parts(batches: Iterator[tuple[pa.Array, ...]], of_page: Callable[..., list[dict]], kind: ArrayType) -> Iterator[pa.Array]:
    """``of_page`` for every page of the batches, given back as Arrow arrays of few pages."""
    arrow_type = to_arrow_type(kind)
    for columns in batches:
        for at in range(0, len(columns[0]), PAGES_AT_ONCE):
            pages = zip(*[c.slice(at, PAGES_AT_ONCE).to_pylist() for c in columns])
            yield pa.array([of_page(*page) for page in pages], arrow_type)


def links_udf(within: str):
    """Arrow function (html, url) → array of (title, href, link) for anchors inside ``within``."""

    @F.arrow_udf(LINK_TYPE)
    def links(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return in_small_parts(batches, lambda html, url: page_links(html, url, within), LINK_TYPE)

    return links


def records_udf(block: str, fields: dict[str, str], list_field: tuple[str, str]):
    """Arrow function html → array of records with the scalar ``fields`` and one list field."""
    rtype = ArrayType(StructType([*[StructField(f, StringType()) for f in fields],
                                  StructField(list_field[0], ArrayType(StringType()))]))

    @F.arrow_udf(rtype)
    def records(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_small_parts(((html,) for html in batches), lambda html: page_records(html, block, fields, list_field), rtype)

    return records
