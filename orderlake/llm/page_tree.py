"""A light tree of an HTML page: its block elements and the runs of text in them."""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "mark", "q", "ruby", "rb", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements whose content is never text of the page.
UNSEEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "math"}
#: An element that begins closes an open one of these kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that end the search for an open element to close.
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "main", "body", "blockquote", "nav", "aside", "header", "footer", "form"}


@dataclass
class Node:
    """A block element, or a run of text directly in one (``tag`` is then ``#text``)."""

    tag: str
    parent: int
    depth: int
    marks: tuple[str, ...] = ()
    text: list[str] = field(default_factory=list)
    linked: int = 0


class PageTree(HTMLParser):
    """``nodes`` of a page in document order, parents first; broken markup is read as browsers do, never refused."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("#page", -1, 0)]
        self.open: list[tuple[str, int]] = [("#page", 0)]
        self.unseen: list[str] = []
        self.links = 0
        self.run: Node | None = None
        self.feed(html)
        self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, 0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNSEEN:
            self.unseen.append(tag)
        if self.unseen:
            return
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br" and self.run:
                self.run.text.append(" ")
            return
        self.run = None
        self.links = 0
        self._close(CLOSES.get(tag, {"p"}))
        if tag in VOID:
            return
        marks = [w for k, v in attrs if k in ("class", "id", "role") and v for w in v.lower().replace("-", " ").replace("_", " ").split()]
        self.nodes.append(Node(tag, self.open[-1][1], len(self.open), tuple(marks)))
        self.open.append((tag, len(self.nodes) - 1))

    def _close(self, tags: set[str]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                del self.open[k:]
                return
            if self.open[k][0] in SCOPES:
                return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in UNSEEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag in self.unseen:
                del self.unseen[self.unseen.index(tag):]
            return
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.run = None
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return

    def handle_data(self, data: str) -> None:
        if self.unseen:
            return
        if not self.run:
            if data.isspace():
                return
            self.run = Node("#text", self.open[-1][1], len(self.open))
            self.nodes.append(self.run)
        self.run.text.append(data)
        self.run.linked += len(data) if self.links else 0
