"""Parse a web page into a tree of blocks, with the counts needed to compute text density."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Index of the body in a page's node list.
BODY = 0

# Elements that start a new block of text. All others are treated as inline markup.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable page text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open elements that each start tag implicitly closes, where HTML makes end tags optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and words in a role, class or id, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsor sponsored subscribe toolbar".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier names, such as `has-sidebar`, that describe an element's contents or topic, not its role.
_QUALIFIER = re.compile(r"\b(?:category|has|no|tag|with)-\S*")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """A block element, or a run of `text` between block boundaries.

    Nodes reference each other by index in document order. Counts initially exclude descendants.
    The `furniture` flag marks boilerplate.
    """

    tag: str
    parent: int
    furniture: bool = False
    text: str = ""
    characters: int = 0
    link_characters: int = 0
    tags: int = 0
    links: int = 0
    classes: str = ""
    children: list[int] = field(default_factory=list)


def parse(html: str) -> list[Node]:
    """Parse HTML, even if malformed or deeply nested, into nodes in document order, body first."""
    builder = _TreeBuilder()
    # HTMLParser may reject `<![` sections and oversized character references. Browsers read them as
    # a comment and a replacement character, respectively.
    builder.feed(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", html.replace("<![", "<! [")))
    # Feed a final tag to flush buffered text. Closing the parser instead would emit an unterminated
    # tag or comment as text, and take quadratic time to do so.
    builder.feed("<br>")
    builder.end_run()
    return builder.nodes


def path_to_body(nodes: list[Node], index: int) -> list[int]:
    """Return the indices of a node and its ancestors, ending with the body."""
    path = [index]
    while path[-1] != BODY:
        path.append(nodes[path[-1]].parent)
    return path


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", -1)]
        self._open = [BODY]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._run_link_characters = 0
        self._in_link = False
        self._skipped_tag = ""
        self._skipped_depth = 0
        self._skipped_within = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipped_depth and tag == self._skipped_tag:
            self._skipped_depth += 1
        if tag in _BLOCK_TAGS:
            self._open_block(tag, dict(attrs))
        elif tag in ("br", "hr"):
            self.end_run()
        elif (
            not self._skipped_depth
            and tag not in _VOID_TAGS
            and tag not in ("html", "head", "body")
        ):
            self._open_inline(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._skipped_depth and tag == self._skipped_tag:
            self._skipped_depth -= 1
        elif tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            while self._close_block() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._skipped_depth:
            self._run.append(data)
            if self._in_link:
                self._run_link_characters += len(" ".join(data.split()))

    def end_run(self) -> None:
        """Flush the text buffered since the last block boundary into a text node."""
        if self._run and (text := " ".join("".join(self._run).split())):
            link_chars = min(self._run_link_characters, len(text))
            self._add(Node("", self._open[-1], False, text, len(text), link_chars))
        self._run, self._run_link_characters = [], 0

    def _open_inline(self, tag: str, attributes: dict[str, str | None]) -> None:
        if tag in _SKIPPED_TAGS or _is_hidden(attributes):
            self._skipped_tag, self._skipped_depth, self._skipped_within = (
                tag,
                1,
                self._open[-1],
            )
            return
        block = self.nodes[self._open[-1]]
        block.tags += 1
        if tag == "a":
            self._in_link = "href" in attributes
            block.links += self._in_link

    def _open_block(self, tag: str, attributes: dict[str, str | None]) -> None:
        self.end_run()
        while (
            current := self.nodes[self._open[-1]].tag
        ) == "p" or current in _IMPLIED_END_TAGS.get(tag, ()):
            self._close_block()
        markers = {tag} & _BOILERPLATE_TAGS
        if attributes:
            attr_text = " ".join(
                attributes.get(name) or "" for name in ("role", "class", "id")
            )
            words = _NAME_WORD.findall(_QUALIFIER.sub("", attr_text))
            markers |= {word.lower() for word in words} & _BOILERPLATE_WORDS
        if self._open_tags["article"]:
            # A header inside an article holds its title, so it is not boilerplate.
            markers -= {"header"}
        boilerplate = bool(markers) or _is_hidden(attributes)
        node = Node(
            tag,
            self._open[-1],
            boilerplate,
            tags=1,
            classes=attributes.get("class") or "",
        )
        self._open.append(self._add(node))
        self._open_tags[tag] += 1

    def _close_block(self) -> str:
        self.end_run()
        closed = self._open.pop()
        if self._skipped_depth and closed == self._skipped_within:
            self._skipped_depth = 0
        if self.nodes[closed].links:
            self._in_link = False
        self._open_tags[self.nodes[closed].tag] -= 1
        return self.nodes[closed].tag

    def _add(self, node: Node) -> int:
        self.nodes[node.parent].children.append(len(self.nodes))
        self.nodes.append(node)
        return len(self.nodes) - 1


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style") or "")
    )
