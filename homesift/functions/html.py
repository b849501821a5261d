"""HTML text as a list of elements, tolerant of end tags that are missing or misplaced."""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that hold nothing and have no end tag.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that end an open paragraph, and that the end tag of an inline element can't reach across.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "details", "div", "dl", "fieldset", "figure", "footer", "form",
          "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre", "section", "table",
          "td", "th", "tr", "ul"}
# By start tag: the open elements that it ends, and those beyond which it ends nothing.
ENDED_BY = {tag: ({"p"}, {"button", "caption", "td", "th"}) for tag in BLOCKS - {"body", "html", "td", "th", "tr"}} | {
    "li": ({"li"}, {"ol", "ul"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}


class Element:
    """An element and the places it covers: its own number, that of the last thing inside it, and its own texts."""

    def __init__(self, tag: str, attributes: dict[str, str], start: int):
        self.tag, self.attributes, self.start, self.end = tag, attributes, start, start
        self.texts: list[tuple[int, str]] = []
        self.children: list[Element] = []
        self.place: set[str] = set()  # among its siblings


class _Reader(HTMLParser):
    """Numbers start tags and texts in the order of the page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.last, self.in_text = 0, False
        self.open = [Element("", {}, 0)]
        self.found: list[Element] = []

    def close_from(self, depth: int) -> None:
        for element in self.open[depth:]:
            element.end = self.last
        del self.open[depth:]

    def innermost(self, tags: set[str], limits: set[str]) -> int:
        """Where the innermost open element with one of the tags stands; 0 if there is none within the limits."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in limits:
                break
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if depth := self.innermost(*ENDED_BY.get(tag, ((), ()))):
            self.close_from(depth)
        self.last, self.in_text = self.last + 1, False
        element = Element(tag, {name: value or "" for name, value in reversed(attrs)}, self.last)
        self.open[-1].children.append(element)
        self.found.append(element)
        if tag not in EMPTY:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # in HTML the slash has no meaning

    def handle_endtag(self, tag: str) -> None:
        self.in_text = False
        if depth := self.innermost({tag}, set() if tag in BLOCKS else BLOCKS):
            self.close_from(depth)

    def handle_comment(self, data: str) -> None:
        self.in_text = False

    def handle_data(self, data: str) -> None:
        texts = self.open[-1].texts
        if self.in_text:
            texts[-1] = (self.last, texts[-1][1] + data)
        else:
            self.last, self.in_text = self.last + 1, True
            texts.append((self.last, data))


def elements(html: str) -> list[Element]:
    """All elements of a page in document order."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    page = reader.open[0]
    reader.close_from(0)
    for parent in (page, *reader.found):
        _place(parent.children)
    return reader.found


def _place(siblings: list[Element]) -> None:
    if siblings:
        siblings[0].place.add("first-child")
        siblings[-1].place.add("last-child")
    for element in {element.tag: element for element in reversed(siblings)}.values():
        element.place.add("first-of-type")
