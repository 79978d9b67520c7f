"""Split an HTML page into text blocks annotated with their position in the markup. Filtering happens downstream."""

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

# Containers are numbered in pre-order with the page as 0, so a container's subtree is the range [`number`, `end`).
# Siblings with the same tag and class or id, such as the parts of a split article, share the same `look`.
# `own` lists the indices of the blocks that belong directly to the container.
PAGE_TYPE = """
    blocks array<struct<text: string, link_chars: int, tag: string, parent: int,
        in_article: boolean, aside: boolean, hinted: int, separate: int>>,
    containers array<struct<number: int, end: int, tag: string, look: int, own: array<int>>>"""

# HTML elements grouped by role.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside div footer form header main nav section td".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
ASIDE_TAGS = frozenset("aside dialog footer menu nav".split())

# Words that indicate boilerplate when they start or end a class, id or role.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Class name prefixes that describe a page or post, as in "has-sidebar" and "tag-cookies".
MODIFIER_WORDS = frozenset("category has no tag with".split())
# Full names, with hyphens removed, that are equivalent to a header element.
HEADER_NAMES = frozenset("header siteheader topbar".split())
# Headings of sections that follow an article, in English, German, French and Spanish, with an optional count.
_TRAILING_SECTION_HEADING = re.compile(
    r"[\d\W]*(?:(?:no |reader |readers' |user )?comments?|leave a (?:comment|reply)|join the discussion"
    r"|(?<=\d )(?:repl(?:y|ies)|responses?|thoughts?)(?: (?:on|to) [\"“].*)?|related (?:articles|posts|stories)"
    r"|(?:leser)?kommentare?|ähnliche (?:artikel|beiträge)"
    r"|(?:laisser un )?commentaires?|articles similaires"
    r"|(?:deja un )?comentarios?|artículos relacionados|(?P<maybe_a_chapter>discussion))(?: ?\(\d+\)| \d+)?:?",
    re.IGNORECASE,
)
_WORD_BREAK = re.compile(r"_|(?<=[a-z])(?=[A-Z][a-z]{2})")
SHORT_CHARS = 70


class Block(NamedTuple):
    """A text block in the block-level element ``tag``, or the state that blocks inherit from an open element.

    ``parent`` is the innermost container, ``hinted`` the innermost that may be boilerplate, and ``separate`` the
    innermost that almost always is (see `_boilerplate_score`). ``aside`` is true if an element or heading
    explicitly marks the block as outside the main content.
    """

    text: str = ""
    link_chars: int = 0
    tag: str = ""
    parent: int = 0
    in_article: bool = False
    aside: bool = False
    hinted: int = 0
    separate: int = 0


def split_page(html: str) -> tuple[list[Block], list[tuple]]:
    """Parse HTML into a `PAGE_TYPE` value: all non-empty blocks in order, entities decoded and whitespace collapsed."""
    page, signature_ids = _Page(html), {}
    block_counts = Counter(block.parent for block in page.blocks)
    direct_blocks = [[] for _ in page.containers]
    for index, block in enumerate(page.blocks):
        outer_id, tag, _ = page.containers[block.parent]
        # Treat a plain single-block container as a paragraph of its enclosing container.
        is_paragraph = (
            block_counts[block.parent] == 1
            and tag not in ("article", "main")
            and block.hinted != block.parent
        )
        direct_blocks[outer_id if is_paragraph else block.parent].append(index)
    ends = list(range(1, len(direct_blocks) + 1))
    for container_id, (outer_id, _, _) in reversed(list(enumerate(page.containers))):
        ends[outer_id] = max(ends[outer_id], ends[container_id])
    containers = [
        (i, ends[i], c[1], signature_ids.setdefault(c, i), direct_blocks[i])
        for i, c in enumerate(page.containers)
    ]
    return list(_mark_trailing_sections(page.blocks, ends)), containers


class _Page(HTMLParser):
    """Parser that collects a page's ``blocks`` and its ``containers``, the latter as (parent, tag, name) tuples."""

    def __init__(self, html: str):
        super().__init__()
        self.blocks, self.containers = [], [(0, "", None)]
        self._open = [("", Block(), False, False)]
        self._open_tags = Counter()
        self._runs = []
        self.feed(html)
        # Flush the remaining buffered input as text, unless it is a truncated tag or comment.
        if not re.match(r"<[A-Za-z!/?]", self.rawdata):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close("p")
        elif tag == "br":
            self.handle_data(" ")
        if tag == "a" or tag == self._open[-1][0] and tag in ("li", "td", "dd", "dt"):
            self._close(tag)
        if tag not in VOID_TAGS:
            (_, state, is_link, skip_text), attributes = self._open[-1], dict(attrs)
            hidden = "hidden" in attributes or "display:none" in (
                attributes.get("style") or ""
            ).replace(" ", "")
            state = self._enter(state, tag, attributes) if tag in BLOCK_TAGS else state
            is_link |= tag == "a" and "href" in attributes
            self._open.append(
                (tag, state, is_link, skip_text or hidden or tag in NON_CONTENT_TAGS)
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        _, state, is_link, skip_text = self._open[-1]
        if not skip_text:
            self._runs.append((data, state, is_link))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The standard parser raises on unknown marked sections."""
        return self.parse_bogus_comment(i, report)

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        if text := " ".join("".join(data for data, _, _ in runs).split()):
            link_chars = sum(
                len(" ".join(data.split())) for data, _, is_link in runs if is_link
            )
            self.blocks.append(Block(text, link_chars, *runs[0][1][2:]))

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with any unclosed elements inside it."""
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1

    def _enter(self, outer: Block, tag: str, attributes: dict) -> Block:
        if (
            tag == "main"
            or attributes.get("role") == "main"
            or attributes.get("itemprop") == "articleBody"
        ):
            tag = "main"
            outer = Block(parent=outer.parent, in_article=True)
            attributes = {}
        score, (*_, parent, in_article, aside, hinted, separate) = (
            _boilerplate_score(tag, attributes, outer.in_article),
            outer,
        )
        if score or tag in CONTAINER_TAGS:
            parent = len(self.containers)
            name = (
                parent
                if tag in ("article", "td")
                else attributes.get("class") or attributes.get("id")
            )
            self.containers.append((outer.parent, tag, name))
        aside |= tag in ASIDE_TAGS or tag == "header" and not in_article
        # An <article> inside a comment list is just a comment, so it inherits the list's boilerplate status.
        if not (
            tag == "article" and separate and self.containers[separate][1] != "form"
        ):
            hinted = parent if score else hinted
            separate = parent if score > 1 else separate
        return Block(
            "", 0, tag, parent, in_article or tag == "article", aside, hinted, separate
        )


def _boilerplate_score(tag: str, attributes: dict, in_article: bool) -> int:
    """Score an element as boilerplate, assuming the main content is elsewhere: 1 is a weak signal, 2 or more is strong.

    A name scores higher if it consists entirely of `ASIDE_WORDS` or contains "comment". Sections are often named
    after their topic, as in "related-work", so their names score one point lower.
    """
    score = 2 * (tag in ("article", "form"))
    if attributes and tag not in ("html", "body") and tag not in HEADING_TAGS:
        for name in " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        ).split():
            parts = _WORD_BREAK.sub("-", name).lower().split("-")
            is_full_match = (
                "".join(parts) in ASIDE_WORDS
                or "".join(parts) in HEADER_NAMES
                and not in_article
            )
            if (
                is_full_match
                or parts[0] in ASIDE_WORDS
                or parts[-1] in ASIDE_WORDS
                and MODIFIER_WORDS.isdisjoint(parts)
            ):
                boost = (is_full_match or ASIDE_WORDS.issuperset(parts)) + (
                    "comment" in name.lower()
                )
                score = max(score, 1 + boost - (tag == "section"))
    return score


def _mark_trailing_sections(blocks: list[Block], ends: list[int]) -> Iterator[Block]:
    """Set ``aside`` on the blocks of each section that starts with a heading like "3 comments".

    The section ends with its container or at the next heading of the same or a higher level. A matching heading
    before any prose is treated as a byline. "Discussion" counts as a regular section inside an article or after
    other headings of the same level.
    """
    trailing_heading = None
    prose_containers = set()
    seen_levels = set()
    for block in blocks:
        if (
            trailing_heading
            and not trailing_heading.parent
            <= block.parent
            < ends[trailing_heading.parent]
        ):
            trailing_heading = None
        if block.tag == "h1" and not block.aside:
            trailing_heading = None
            prose_containers = set()
            seen_levels = set()
        elif (
            block.tag in HEADING_TAGS
            and not block.aside
            and (not trailing_heading or block.tag <= trailing_heading.tag)
        ):
            match = prose_containers & {
                0,
                block.hinted,
            } and _TRAILING_SECTION_HEADING.fullmatch(block.text)
            has_sections = (
                block.tag in seen_levels
                or block.separate
                and block.separate in prose_containers
            )
            trailing_heading = (
                block
                if match and not (match["maybe_a_chapter"] and has_sections)
                else None
            )
            seen_levels.add(block.tag)
        elif len(block.text) - block.link_chars >= SHORT_CHARS and not block.aside:
            prose_containers.add(block.hinted)
        yield block._replace(aside=True) if trailing_heading else block
