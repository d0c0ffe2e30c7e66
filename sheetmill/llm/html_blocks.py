"""Cutting a page into blocks of text, each with what its markup says about it. For use inside tasks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML elements, by what they do to the flow of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th".split())

# Words in a class, id or role that name the furniture around an article, or the article itself.
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_NAMES = frozenset("article articlebody entry main post story".split())

# Words that suggest that an element is only named after furniture beside it, as in `content-sidebar-wrap`.
LAYOUT_NAMES = frozenset(
    "closed columns container content grid layout open page site wrap wrapper".split()
)

# Comments, declarations, elements whose content is not markup, and tags. Whatever is left open runs to the end of the
# page, as in a browser, so no damage can make the search go back.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(?:[!?]|/(?![a-z]))[^>]*+>?
    | <(?P<raw>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NUMERIC_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_MODIFIER = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display:\s*none|visibility:\s*hidden")


@dataclass(frozen=True, eq=False)
class BoilerplateElement:
    """An element that looks like furniture, the next such one around it, and whether it `may_wrap` the page instead."""

    outer: BoilerplateElement | None
    may_wrap: bool


class ElementContext(NamedTuple):
    """An open element, with the tag of its `block` element, the number of that one's `parent`, and its `depth`.

    `article` is the number of the innermost article element around it, else -1 within anything that is named like the
    main content, else 0. `furniture` is the innermost element around it that is furniture by its tag or name.
    """

    tag: str = ""
    block: str = ""
    number: int = 0
    parent: int = 0
    depth: int = 0
    article: int = 0
    furniture: BoilerplateElement | None = None
    heading: bool = False
    link: bool = False
    unseen: bool = False


class Block(NamedTuple):
    """Text between two block boundaries, with single spaces, and the share of it that lies in links.

    `shared_depth` is the depth of the innermost element that holds both this block and the one before.
    """

    text: str
    link_density: float
    place: ElementContext
    shared_depth: int


def _open_element(
    outer: ElementContext, tag: str, attributes: dict[str, str], number: int
) -> ElementContext:
    described = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).strip()
    names = set()
    if described and tag not in ("html", "body"):
        names = {
            part.lower()
            for part in _NAME_PART.findall(_LAYOUT_MODIFIER.sub("", described))
        }
    hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    unseen = outer.unseen or hidden or tag in INVISIBLE_TAGS
    if tag not in BLOCK_TAGS:
        return outer._replace(
            tag=tag,
            link=outer.link or (tag == "a" and "href" in attributes),
            unseen=unseen,
        )
    heading = tag[0] == "h" and tag[1].isdigit()
    is_article = tag in ("article", "main") or (
        not heading and tag != "p" and not names.isdisjoint(ARTICLE_NAMES)
    )
    page_header = (tag == "header" or "header" in names) and not (
        outer.article or is_article
    )
    furniture = None if tag == "main" else outer.furniture
    if tag != "main" and (
        page_header
        or tag in BOILERPLATE_TAGS
        or not (heading or names.isdisjoint(BOILERPLATE_NAMES))
    ):
        furniture = BoilerplateElement(
            furniture,
            may_wrap=tag == "form" or is_article or not names.isdisjoint(LAYOUT_NAMES),
        )
    article = number if tag == "article" else outer.article or -is_article
    return ElementContext(
        tag,
        tag,
        number,
        outer.number,
        outer.depth + 1,
        article,
        furniture,
        heading,
        outer.link,
        unseen,
    )


class _Segmenter:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [ElementContext()]
        self._open_tags = Counter()
        self._elements = 0
        self._pieces: list[str] = []
        self._linked = self._shared_depth = 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.end(tag)
        if tag in BLOCK_TAGS and not self._open[-1].unseen:
            self.end("p")
        if tag == "br":
            self.text(" ")
        if tag not in VOID_TAGS and not (
            tag in INVISIBLE_TAGS and attributes.endswith("/")
        ):
            self._elements += 1
            self._open_tags[tag] += 1
            named = {
                name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
            }
            self._open.append(_open_element(self._open[-1], tag, named, self._elements))

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        closed = None
        while closed != tag and self._open_tags[tag]:
            closed = self._open[-1].tag
            if closed in BLOCK_TAGS:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1
            self._shared_depth = min(self._shared_depth, self._open[-1].depth)

    def text(self, source: str) -> None:
        if source and not self._open[-1].unseen:
            # A number of thousands of digits is no character either, but Python refuses to convert it.
            self._pieces.append(unescape(_NUMERIC_REFERENCE.sub(r"&#\1", source)))
            self._linked += (
                len(" ".join(self._pieces[-1].split())) if self._open[-1].link else 0
            )

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(
                    text, self._linked / len(text), self._open[-1], self._shared_depth
                )
            )
            self._shared_depth = self._open[-1].depth
        self._pieces, self._linked = [], 0


def split_blocks(html: str) -> list[Block]:
    """The visible blocks of a page in order, with character references decoded. Unclosed and stray tags do no harm."""
    segmenter, position = _Segmenter(), 0
    for markup in _MARKUP.finditer(html):
        segmenter.text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            segmenter.end(markup["tag"].lower())
        elif markup["tag"]:
            segmenter.start(markup["tag"].lower(), markup["attributes"])
    segmenter.text(html[position:])
    segmenter.end_block()
    return segmenter.blocks
