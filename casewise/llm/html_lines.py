"""Read the visible text of a web page as lines, one for each block, with what its markup tells.

Parts marked as something else than the article (menus, footers, forms, adverts and so on, by
element, role, class or id) are left out. A line inside the article is sure, unless it is mostly
links; where a page marks no article, every line is doubtful.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that hold no text of their own and have no end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
HIDDEN = set("script style noscript template head title nav footer aside svg iframe object canvas "
             "select textarea button dialog menu video audio datalist".split())
#: Elements that start and end a line.
BLOCKS = set("address article aside blockquote body caption center dd details div dl dt fieldset "
             "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol "
             "p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that end an open one of the given kinds, up to the given container.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}),
        "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table"}),
        "th": ({"td", "th"}, {"table"})}
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar "
            "navigation search".split())
#: Words in a class or id that mark a part as no article text.
NAMES = set("ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs "
            "comment comments commentlist consent cookie cookies disqus footer gdpr login menu modal "
            "nav navbar navigation newsletter notice notices pager pagination popup promo promotion "
            "related reply replies respond share sharing sidebar signup social sponsor sponsored "
            "subscribe toolbar widget widgets".split())
#: The same outside an article only: inside, they hold its title.
PAGE_NAMES = {"header", "masthead"}
#: A name with one of these tells about a part's surroundings, as in ``has-sidebar``.
ABOUT_OTHERS = {"has", "no", "with", "without"}

_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Line(NamedTuple):
    text: str
    doubtful: bool


class _Part:
    """A marked part of the page, unless it turns out to hold the page's main part: a form may hold
    an article, and any part the main element."""

    def __init__(self, outer: _Part | None, is_form: bool) -> None:
        self.outer, self.is_form, self.holds = outer, is_form, set()
        self.is_dropped: bool | None = None

    def hold(self, tag: str) -> None:
        part: _Part | None = self
        while part and tag not in part.holds:
            part.holds.add(tag)
            part = part.outer

    def decide(self) -> None:
        """Called for outer parts first."""
        is_wrapper = "main" in self.holds or (self.is_form and "article" in self.holds)
        self.is_dropped = not is_wrapper or bool(self.outer and self.outer.is_dropped)


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, _Part | None]] = []
        self.open: Counter[str] = Counter()
        self.parts: list[_Part] = []
        self.part: _Part | None = None
        self.hidden = 0
        self.data: list[str] = []
        self.linked = 0
        #: Text, the marked part around it, inside an article (2), a main part (1) or neither,
        #: and whether most of it is links.
        self.blocks: list[tuple[str, _Part | None, int, bool]] = []

    def flush(self) -> None:
        text = " ".join("".join(self.data).split())
        if text:
            zone = 2 if self.open["article"] else 1 if self.open["main"] else 0
            self.blocks.append((text, self.part, zone, 2 * self.linked > len(text)))
        self.data, self.linked = [], 0

    def is_marked(self, tag: str, attributes: dict[str, str | None]) -> bool:
        if tag in ("html", "body", "main"):
            return False
        if tag == "form" or (tag == "header" and not self.open["article"]):
            return True
        if "hidden" in attributes or attributes.get("aria-hidden") == "true" \
                or (attributes.get("role") or "").lower() in ROLES:
            return True
        for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
            words = {w.lower() for w in _WORDS.findall(name)}
            if words & ABOUT_OTHERS:
                continue
            if words & NAMES or (words & PAGE_NAMES and not self.open["article"]):
                return True
        return False

    def pop(self) -> str:
        tag, part = self.stack.pop()
        self.open[tag] -= 1
        self.hidden -= tag in HIDDEN
        if part:
            self.part = part.outer
        return tag

    def close_through(self, tags: set[str], limits: set[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``limits`` is further in."""
        if not any(self.open[tag] for tag in tags):
            return
        for tag, _ in reversed(self.stack):
            if tag in tags:
                while self.pop() not in tags:
                    pass
                return
            if tag in limits:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.data.append(" ")
        if tag in BLOCKS:
            self.flush()
            self.close_through({"p"}, {"table", "td", "button"})
            if tag in ENDS:
                self.close_through(*ENDS[tag])
        if tag == "body":
            self.close_through({"head"}, set())
        if tag in VOID:
            return
        if tag in ("main", "article") and self.part:
            self.part.hold(tag)
        part = None
        if self.is_marked(tag, dict(attrs)):
            part = self.part = _Part(self.part, tag == "form")
            self.parts.append(part)
        self.stack.append((tag, part))
        self.open[tag] += 1
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
            self.close_through({tag}, set())
        elif tag not in VOID:
            self.close_through({tag}, BLOCKS - {"p"} if tag not in HIDDEN else set())

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.data.append(data)
            if self.open["a"]:
                self.linked += len(data)


def article_lines(html: str | None) -> list[Line]:
    """The lines of a page that may belong to its article, in page order. White space in a line is
    one space. Null and empty pages have none."""
    html = html or ""
    tail = html.rfind("<")
    if tail > html.rfind(">") and re.match("[A-Za-z/!?]", html[tail + 1:tail + 2]):
        html = html[:tail]  # the page ends within a tag
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.flush()
    for part in reader.parts:
        part.decide()
    blocks = [(text, zone, linked) for text, part, zone, linked in reader.blocks
              if not (part and part.is_dropped)]
    zone = max((zone for _, zone, _ in blocks), default=0)
    return [Line(text, not zone or linked) for text, z, linked in blocks if z == zone]
