"""Main content extraction from web pages using composite text density.

Implements Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Density
cannot distinguish an article from other link-free prose, so blocks that the page itself marks as
boilerplate (menus, footers, adverts, comments, etc.) are never selected. If a page marks nothing,
layout heuristics restrict the search.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame

from cardflow.llm.frames import with_text_metrics
from cardflow.llm.page_layout import Layout
from cardflow.llm.page_tree import BODY, Node, parse, path_to_body


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add `text`, the main content of the full `html`, one block per line. Requires no shuffle.

    Character references are decoded and whitespace within a block is collapsed to one space. Null,
    empty and boilerplate-only pages yield an empty string. Malformed markup is parsed on a
    best-effort basis, and duplicate rows are preserved.
    """

    def extract_batch(htmls: pa.Array) -> list[list[str]]:
        return [[extract_main_text(html) for html in htmls.to_pylist()]]

    return with_text_metrics(pages, "html", extract_batch, "text string")


def extract_main_text(html: str) -> str:
    """Extract the text blocks of a page's main content, in document order.

    The threshold is the minimum density on the path from the best subtree to the body. Each node
    that meets it contributes its own best subtree, expanded to the enclosing `article` element if
    any. The search is limited to the content region containing the overall best subtree and skips
    comment threads. Short blocks between the headline and the selected nodes, such as subheadings,
    are also included.
    """
    nodes = parse(html)
    _accumulate_subtree_counts(nodes)
    _propagate_boilerplate(nodes)
    link_ratio = max(nodes[BODY].link_characters, 1) / max(nodes[BODY].characters, 1)
    densities = [
        0.0 if node.furniture else composite_density(node, link_ratio) for node in nodes
    ]
    layout = Layout(nodes)
    best_subtrees = _find_best_subtrees(nodes, densities, layout.threads)

    path = path_to_body(nodes, best_subtrees[layout.narrowed(best_subtrees[BODY])])
    threshold = min(densities[index] for index in path)
    link_lists = {
        index for index, node in enumerate(nodes) if _is_link_list(node)
    } - set(path)
    articles = _find_enclosing_articles(nodes)
    content_roots = [articles[path[0]]] if path[0] in articles else layout.story(path)

    selected = set()
    stack = list(content_roots)
    excluded = link_lists | layout.threads
    while stack:
        index = stack.pop()
        if densities[index] >= threshold and index not in excluded:
            selected.add(articles.get(best_subtrees[index], best_subtrees[index]))
            stack += nodes[index].children
    if layout.headline and content_roots != [BODY]:
        content_nodes = _collect_subtree_nodes(nodes, set(content_roots), excluded)
        span = range(layout.headline, max(selected, default=BODY))
        selected |= {
            index for index in content_nodes if index in span and nodes[index].text
        }
    return _text(
        nodes, selected, {index for index in link_lists if densities[index] < threshold}
    )


def composite_density(node: Node, link_ratio: float) -> float:
    """Return characters per tag, penalised for the node's links; `link_ratio` is page-wide."""
    chars = node.characters
    link_chars = node.link_characters
    tags = max(node.tags, 1)
    if chars == 0:
        return 0.0
    expected_links = (
        chars / max(chars - link_chars, 1) * link_chars + link_ratio * chars
    )
    text_link_ratio = chars / max(link_chars, 1) * tags / max(node.links, 1)
    return (
        chars
        / tags
        * math.log(text_link_ratio)
        / math.log(math.log(expected_links + math.e))
    )


def _accumulate_subtree_counts(nodes: list[Node]) -> None:
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        parent.characters += node.characters
        parent.link_characters += node.link_characters
        parent.tags += node.tags
        parent.links += node.links


def _propagate_boilerplate(nodes: list[Node]) -> None:
    """Propagate the boilerplate flag to descendants, but clear it on content wrappers.

    A wrapper, such as a form around the whole page, contains the `main` element, or an article with
    a title, or a title with paragraphs and most of the page's text.
    """
    subtree_tags = [{node.tag} & {"main", "article", "h1", "p"} for node in nodes]
    for index in range(len(nodes) - 1, BODY, -1):
        subtree_tags[nodes[index].parent] |= subtree_tags[index]
    for node, tags in zip(nodes[1:], subtree_tags[1:], strict=True):
        if node.furniture:
            dominant = (
                2 * node.characters > nodes[BODY].characters and node.tag != "header"
            )
            is_wrapper = (
                "main" in tags
                or tags >= {"article", "h1"}
                or dominant
                and tags >= {"h1", "p"}
            )
            node.furniture = not is_wrapper
        node.furniture |= nodes[node.parent].furniture


def _find_best_subtrees(
    nodes: list[Node], densities: list[float], excluded: set[int]
) -> list[int]:
    """For each node, find the node in its subtree with the highest sum of child densities."""
    density_sums = [
        sum(densities[i] for i in node.children if i not in excluded) for node in nodes
    ]
    best = list(range(len(nodes)))
    for index in range(len(nodes) - 1, BODY, -1):
        parent = nodes[index].parent
        if density_sums[best[index]] > density_sums[best[parent]]:
            best[parent] = best[index]
    return best


def _find_enclosing_articles(nodes: list[Node]) -> dict[int, int]:
    """Map each node within an `article` element to the outermost such element."""
    articles = {}
    for index, node in enumerate(nodes):
        if node.parent in articles or node.tag == "article":
            articles[index] = articles.get(node.parent, index)
    return articles


def _is_link_list(node: Node) -> bool:
    return node.links > 1 and 2 * node.link_characters > node.characters


def _collect_subtree_nodes(
    nodes: list[Node], roots: set[int], excluded: set[int]
) -> set[int]:
    """Collect the nodes in the subtrees of `roots`, pruning boilerplate and `excluded` subtrees."""
    included = set()
    for i, node in enumerate(nodes):
        if (
            (i in roots or node.parent in included)
            and not node.furniture
            and i not in excluded
        ):
            included.add(i)
    return included


def _text(nodes: list[Node], selected: set[int], excluded: set[int]) -> str:
    indices = sorted(_collect_subtree_nodes(nodes, selected, excluded))
    return "\n".join(nodes[index].text for index in indices if nodes[index].text)
