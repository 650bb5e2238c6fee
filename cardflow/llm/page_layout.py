"""Locate main content that no tag or class marks, using the headline and excluding comments."""

from collections import Counter
from collections.abc import Iterable

from cardflow.llm.page_tree import BODY, Node, path_to_body

# Maximum length of a line treated as a post's author or date. Paragraphs must be longer.
BYLINE_CHARACTERS = 60

_POST_TAGS = frozenset({"article", "div", "li"})
_TITLE_TAGS = frozenset({"h1", "h2", "h3"})


class Layout:
    """A page's first `headline`, if any, and the nodes in `threads`, such as reader comments."""

    def __init__(self, nodes: list[Node]) -> None:
        self._nodes = nodes
        self.headline = next(
            (i for i, node in enumerate(nodes) if _is_headline(node)), None
        )
        self._headed = path_to_body(nodes, self.headline or BODY)[1:]
        self.threads = self._threads() if self.headline else set()
        self._prose = self._totals(
            node.characters * (_is_paragraph(node) and index not in self.threads)
            for index, node in enumerate(nodes)
        )

    def narrowed(self, index: int) -> int:
        """Descend through wrappers towards the headline while that child has the most prose."""
        for child in reversed(self._headed):
            if self._nodes[child].parent == index:
                siblings = self._nodes[index].children
                is_wrapper = not any(_is_paragraph(self._nodes[i]) for i in siblings)
                if (
                    is_wrapper
                    and self._prose[child] == max(self._prose[i] for i in siblings) > 0
                ):
                    index = child
        return index

    def story(self, path: list[int]) -> list[int]:
        """Return the content root and the following siblings that continue its content.

        The root is the deepest node on `path` that is `main` or contains the headline.
        """
        nodes = self._nodes
        headline_ancestors = set(self._headed)
        root = next(
            (i for i in path if nodes[i].tag == "main" or i in headline_ancestors), BODY
        )
        siblings = [] if root == BODY else nodes[nodes[root].parent].children
        return [root, *(i for i in siblings if i > root and self._continues(root, i))]

    def _continues(self, root_index: int, sibling_index: int) -> bool:
        """Check whether a following sibling continues the main content.

        It must contain prose and either match the root's tag and classes, be a section, or have
        more prose than the root.
        """
        root = self._nodes[root_index]
        node = self._nodes[sibling_index]
        same_type = (node.tag, node.classes) == (root.tag, root.classes)
        is_section = node.tag == "section" or any(
            self._nodes[i].tag == "h2" for i in node.children
        )
        return self._prose[sibling_index] > (
            0 if same_type or is_section else self._prose[root_index]
        )

    def _threads(self) -> set[int]:
        """Find the nodes in comment threads.

        A thread follows the main content's first paragraph and consists mostly of posts, at least
        two of which have the same tag and classes.
        """
        nodes = self._nodes
        posts = self._posts()
        threads = set()
        paragraphs = (
            i for i in range(self.headline, len(nodes)) if _is_paragraph(nodes[i])
        )
        for index in range(next(paragraphs, len(nodes)), len(nodes)):
            node = nodes[index]
            if node.parent in threads:
                threads.add(index)
            elif child_posts := [
                nodes[child] for child in node.children if child in posts
            ]:
                max_repeats = max(
                    Counter((p.tag, p.classes) for p in child_posts).values()
                )
                if (
                    max_repeats > 1
                    and 2 * sum(p.characters for p in child_posts) > node.characters
                ):
                    threads.add(index)
        return threads

    def _posts(self) -> set[int]:
        """Find posts: untitled blocks with text plus a byline that is not a plain paragraph."""
        nodes = self._nodes

        def is_byline(node: Node) -> bool:
            block = nodes[node.parent]
            return 0 < len(node.text) <= BYLINE_CHARACTERS and (
                block.tag,
                block.tags,
            ) != ("p", 1)

        lines = self._totals(bool(node.text) for node in nodes)
        bylines = self._totals(map(is_byline, nodes))
        titles = self._totals(node.tag in _TITLE_TAGS for node in nodes)
        return {
            index
            for index, node in enumerate(nodes)
            if node.tag in _POST_TAGS
            and lines[index] > 1
            and bylines[index]
            and not titles[index]
        }

    def _totals(self, node_values: Iterable[int]) -> list[int]:
        """Sum the per-node values over each node's subtree, including the node itself."""
        totals = list(node_values)
        for index in range(len(totals) - 1, BODY, -1):
            totals[self._nodes[index].parent] += totals[index]
        return totals


def _is_headline(node: Node) -> bool:
    return (
        node.tag == "h1"
        and node.characters > node.link_characters
        and not node.furniture
    )


def _is_paragraph(node: Node) -> bool:
    non_link_chars = node.characters - node.link_characters
    return node.tag == "p" and non_link_chars > BYLINE_CHARACTERS and not node.furniture
