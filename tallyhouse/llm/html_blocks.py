"""Segmentation of a web page into text blocks, each annotated with its markup context."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": ("a",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Words in class names, ids and roles that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr login
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing sidebar signup social sponsor sponsored subscribe widget""".split()
)
# Words that make a class name describe a wrapper or a topic, as in "has-sidebar" or "tag-social".
_QUALIFIER_WORDS = frozenset("category has layout no tag with without".split())
# Words in class names and ids that suggest main content.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ElementContext(NamedTuple):
    """Markup context that a text inherits from its enclosing elements.

    ``box``, ``parent`` and ``article`` are element sequence numbers. ``titled`` is true from an
    ``h1`` to the end of its parent element, unless that is the root, ``html`` or ``body``.
    """

    unseen: bool = False
    furniture: bool = False
    form: bool = False
    header: bool = False
    heading: bool = False
    link: bool = False
    main: bool = False
    titled: bool = False
    named_content: bool = False
    article: int = 0
    tag: str = ""
    box: int = 0
    parent: int = 0


class TextBlock(NamedTuple):
    """A run of text between two block boundaries, with its whitespace collapsed."""

    text: str
    link_density: float
    place: ElementContext


def split_blocks(html: str) -> list[TextBlock]:
    """Return a page's visible blocks in order. Unclosed and stray tags are tolerated."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.finish()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[TextBlock] = []
        self._stack = [("", ElementContext())]
        self._open: Counter[str] = Counter()
        self._runs: list[tuple[str, ElementContext]] = []
        self._elements = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self._after_break:
                self._end_block()
            self.handle_data(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS and not any(
            self._open[name] for name in _NON_TEXT_TAGS
        ):
            self.handle_endtag("p")
        while self._stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(self._stack[-1][0])
        parent_tag, parent_context = self._stack[-1]
        if tag == "h1" and parent_tag not in ("", "html", "body"):
            self._stack[-1] = parent_tag, parent_context._replace(titled=True)
        if tag not in _VOID_TAGS:
            self._elements += 1
            self._open[tag] += 1
            self._stack.append(
                (
                    tag,
                    _build_child_context(
                        self._stack[-1][1], tag, dict(attrs), self._elements
                    ),
                )
            )

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            closed_tag, _ = self._stack.pop()
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break
        if tag in _BLOCK_TAGS and not self._stack[-1][1].unseen:
            self._end_block()

    def handle_data(self, data: str) -> None:
        context = self._stack[-1][1]
        if not context.unseen:
            self._runs.append((data, context))
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do, because the base class may raise."""
        return self.parse_bogus_comment(i)

    def finish(self) -> None:
        """Flush the last block, discarding any truncated tag or comment at the end of the page."""
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._end_block()

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        if text := " ".join("".join(data for data, _ in runs).split()):
            link_chars = sum(
                len(" ".join(data.split())) for data, context in runs if context.link
            )
            context = next(context for data, context in runs if data.strip())
            self.blocks.append(TextBlock(text, link_chars / len(text), context))


def _build_child_context(
    parent: ElementContext,
    tag: str,
    attributes: dict[str, str | None],
    element_index: int,
) -> ElementContext:
    """Derive an element's context from its tag, its attributes and its parent's context."""
    is_block = tag in _BLOCK_TAGS
    is_main = tag == "main" or attributes.get("role") == "main"
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    words = (
        _extract_name_words(tag, attributes)
        if attributes and tag not in ("html", "body")
        else set()
    )
    has_boilerplate_name = not words.isdisjoint(_BOILERPLATE_WORDS)
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    return ElementContext(
        unseen=parent.unseen
        or tag in _NON_TEXT_TAGS
        or bool(is_hidden)
        or (has_boilerplate_name and not is_block),
        furniture=not is_main
        and (parent.furniture or tag in _BOILERPLATE_TAGS or has_boilerplate_name),
        form=not (is_main or is_article) and (parent.form or tag == "form"),
        header=parent.header or tag == "header",
        heading=parent.heading or tag in _HEADING_TAGS,
        link=parent.link or (tag == "a" and "href" in attributes),
        main=parent.main or is_main,
        titled=parent.titled,
        named_content=parent.named_content or not words.isdisjoint(_CONTENT_WORDS),
        article=parent.article or (element_index if is_article else 0),
        tag=tag if is_block else parent.tag,
        box=element_index if is_block else parent.box,
        parent=parent.box if is_block else parent.parent,
    )


def _extract_name_words(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Return the words in class, role and id. Skip a heading's id, which only repeats its text."""
    keys = ("class", "role") if tag in _HEADING_TAGS else ("class", "role", "id")
    names = " ".join(attributes.get(key) or "" for key in keys).split()
    word_sets = (
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} for name in names
    )
    return set().union(*(words for words in word_sets if not words & _QUALIFIER_WORDS))
