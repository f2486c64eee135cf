"""Parse HTML into runs of visible text and their enclosing elements, flagged as content or boilerplate by markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Inline elements do not split a text run, void elements have no end tag, and non-text elements are never extracted.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())

# Tags, and keywords in class, id and role attributes, that indicate main content or boilerplate.
CONTENT_TAGS = frozenset({"article", "main"})
CONTENT_WORDS = frozenset("article content entry main post story".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright discussion foot footer header login masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo recommended related replies reply search share side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    parent: "Element | None" = None
    furniture: bool = False
    content: bool = False
    unseen: bool = False
    linked: bool = False
    classes: str = ""
    # Index range [first, end) of the text runs inside this element.
    first: int = 0
    end: int = 0


@dataclass(slots=True)
class TextRun:
    parts: list[str] = field(default_factory=list)
    linked_parts: list[str] = field(default_factory=list)
    holder: Element | None = None


class _TextRunParser(HTMLParser):
    """Collects text runs and their enclosing elements. Tolerates missing and unmatched end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.runs: list[TextRun] = []
        self.elements = [Element("")]
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._run, self._after_break = TextRun(), False

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self._line_break()
            return
        if (
            tag not in INLINE_TAGS
            and tag not in NON_TEXT_TAGS
            and not self._open[-1].unseen
        ):
            self._end_run()
            self._close("p")
        if tag in VOID_TAGS:
            return
        if tag in IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        tokens = (
            _tokenize_attributes(attributes)
            if attributes and tag not in ("html", "body")
            else frozenset()
        )
        is_boilerplate = tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(
            tokens
        )
        is_hidden = (
            tag in NON_TEXT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        element = Element(
            tag,
            self._holder(),
            is_boilerplate,
            tag in CONTENT_TAGS or not CONTENT_WORDS.isdisjoint(tokens),
            parent.unseen or is_hidden,
            parent.linked or (tag == "a" and "href" in attributes),
            attributes.get("class", ""),
            len(self.runs),
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag not in INLINE_TAGS:
            self.elements.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        self._close(tag)

    def handle_endtag(self, tag):
        self._close(tag)

    def handle_data(self, data):
        if self._open[-1].unseen:
            return
        self._run.parts.append(data)
        if self._open[-1].linked:
            self._run.linked_parts.append(data)
        if data.strip():
            self._run.holder, self._after_break = self._holder(), False

    def parse_marked_section(self, start, report=True):
        return self.parse_bogus_comment(start, report)

    def close(self):
        super().close()
        self._end_run()
        for element in self._open:
            element.end = len(self.runs)

    def _holder(self) -> Element:
        innermost = self._open[-1]
        return innermost.parent if innermost.tag in INLINE_TAGS else innermost

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as the end of the block."""
        if self._after_break:
            self._end_run()
        self._run.parts.append(" ")
        self._after_break = True

    def _end_run(self) -> None:
        if self._run.holder:
            self.runs.append(self._run)
            self._run = TextRun()

    def _close(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            element = self._open.pop()
            if element.tag not in INLINE_TAGS and not element.unseen:
                self._end_run()
            element.end = len(self.runs)
            self._open_tags[element.tag] -= 1


def flatten(html: str) -> tuple[list[TextRun], list[Element]]:
    """Return the text runs and block elements in document order. The first element is a synthetic page root."""
    parser = _TextRunParser()
    parser.feed(_replace_oversized_charrefs(html))
    parser.close()
    return parser.runs, parser.elements


def _replace_oversized_charrefs(html: str) -> str:
    """Replace decimal character references far beyond the Unicode range with U+FFFD, as Python can fail to parse them."""
    return re.sub("&#[0-9]{100,};?", "\ufffd", html)


def _tokenize_attributes(attributes: dict[str, str]) -> frozenset[str]:
    attribute_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return frozenset(
        word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", attribute_text))
    )
