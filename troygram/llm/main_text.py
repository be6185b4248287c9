"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Article content has many characters per tag and little link text. Each node gets a density from
these counts, and the node with the largest sum of child densities is the article's core. The
minimum density on the path from the core to the body is the threshold for other elements: link
lists inside the core are dropped if below it, and elements next to the core are included if above
it. Boilerplate is excluded beforehand.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troygram.llm.arrays import Ragged, objects
from troygram.llm.html_furniture import (
    LANDMARK_TAGS,
    find_boilerplate,
    get_tag_and_class,
)
from troygram.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    Element,
    HtmlTree,
    parse_html,
)
from troygram.llm.steps import batched_text_udf

_TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset("blockquote dl figure ol p pre ul".split())
_TABLE_STRUCTURE_TAGS = frozenset("table tbody tfoot thead tr".split())
_PROSE_TAGS = _TEXT_BLOCK_TAGS | {"table"}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main ``text`` from each row's full ``html`` and add its length as ``n_chars``.

    Blocks are joined with newlines in document order. Within a block, character references are
    decoded and whitespace is collapsed to single spaces. Null HTML, or HTML without main text,
    yields an empty string. Rows are processed independently, so null or duplicate ids and URLs do
    not affect the result.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        encoded = objects(Ragged.of_bytes(htmls).to_binary())
        return pa.array(
            [main_text(html.decode(errors="replace")) for html in encoded], pa.string()
        )

    return pages.withColumn(
        "text", batched_text_udf(extract_batch, "string")("html")
    ).withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str) -> str:
    tree, lines = parse_html(html), {}
    is_content = _TextDensities(tree).content()
    for element, line, text in tree.runs:
        if is_content[element]:
            lines.setdefault(line, []).append(text)
    return "\n".join(
        filter(None, (" ".join("".join(parts).split()) for parts in lines.values()))
    )


class _TextDensities:
    """Per-element counts and text densities for a page, stored as lists in document order.

    Only blocks and links count as tags, so inline formatting does not lower a paragraph's density.
    An element's own text counts as one extra block if the element also has child blocks.
    """

    def __init__(self, tree: HtmlTree):
        self.tree = tree
        self.is_furniture = find_boilerplate(tree)
        nodes = [node for node in tree.elements if not self.is_furniture[node.index]]
        is_link = [
            node.tag == "a" and "href" in node.attributes.lower()
            for node in tree.elements
        ]
        in_link = tree.inherited(is_link)

        chars, link_chars, links, blocks = ([0] * len(is_link) for _ in range(4))
        for node in nodes:
            idx = node.index
            chars[node.block] += tree.own_chars[idx]
            link_chars[node.block] += tree.own_chars[idx] * in_link[idx]
            links[node.block] += is_link[idx]
            if node.parent and node.tag in BLOCK_TAGS:
                blocks[node.parent.index] += 1
        tags = [
            n_blocks + n_links + bool(n_blocks and n_chars)
            for n_blocks, n_links, n_chars in zip(blocks, links, chars)
        ]

        self.chars = tree.totals(chars)
        self.link_chars = tree.totals(link_chars)
        self.titles = tree.titles(self.is_furniture)
        self.link_share = self.link_chars[0] / max(1, self.chars[0])
        counts = self.chars, self.link_chars, tree.totals(tags), tree.totals(links)
        self.density = list(map(self._composite, *counts))
        self.sums = list(map(self._composite, chars, link_chars, links, links))
        for node in nodes[1:]:
            self.sums[node.parent.index] += self.density[node.index]

    def content(self) -> list[bool]:
        """Return a mask of the elements whose own text belongs to the article."""
        path = [self._core()]
        while path[-1].parent:
            path.append(path[-1].parent)
        threshold = min(self.density[node.index] for node in path)
        branch_by_parent = {node.parent.index: node for node in path[:-1]}
        article_root = next(
            (node for node in path if node.tag in LANDMARK_TAGS), path[0]
        )

        is_content = [False] * len(self.chars)
        for node in self.tree.elements:
            idx = node.index
            if node is path[0] or idx in branch_by_parent:
                is_content[idx] = idx >= article_root.index
            elif self.is_furniture[idx] or self._is_link_list(node, threshold):
                continue
            elif is_content[node.parent.index]:
                is_content[idx] = True
            elif branch := branch_by_parent.get(node.parent.index):
                is_content[idx] = self._continues(node, branch, article_root, threshold)
        return is_content

    def _continues(
        self, node: Element, branch: Element, article_root: Element, threshold: float
    ) -> bool:
        """Return whether a sibling of the ``branch`` containing the core belongs to the article.

        The title is included. Nothing else is added if ``article_root`` is a landmark element.
        Otherwise, prose and siblings with the branch's tag and class can be included, under looser
        criteria if they share a wrapper with the title.
        """
        idx = node.index
        is_wrapped = node.parent.parent is not None
        if self.titles[idx] and not self.titles[branch.index]:
            return idx < branch.index and (is_wrapped or article_root is branch)
        if article_root.tag in LANDMARK_TAGS:
            return False
        is_dense = self.density[idx] >= threshold
        same_selector = get_tag_and_class(node) == get_tag_and_class(branch)
        same_class_selector = same_selector and get_tag_and_class(node)[1] is not None
        if self.titles[branch.index]:
            return same_class_selector and article_root is branch and idx > branch.index
        if is_wrapped and self.titles[node.parent.index]:
            is_eligible = same_selector or not self.link_chars[idx]
            return (
                same_class_selector
                or node.tag in _PROSE_TAGS
                or (is_dense and is_eligible)
            )
        if same_class_selector:
            return is_dense or is_wrapped
        is_comparable = same_selector and 2 * self.sums[idx] >= self.sums[branch.index]
        return (
            is_dense
            and article_root is branch
            and (is_comparable or node.tag in _PROSE_TAGS)
        )

    def _is_link_list(self, node: Element, threshold: float) -> bool:
        idx = node.index
        if (
            node.tag not in BLOCK_TAGS
            or node.tag in HEADING_TAGS
            or self.density[idx] >= threshold
        ):
            return False
        max_link_ratio = 0.9 if node.tag in ("p", "li", "td") else 0.5
        return (
            self.link_chars[idx] > max_link_ratio * self.chars[idx]
            and not self.titles[idx]
        )

    def _composite(self, chars: int, link_chars: int, tags: int, links: int) -> float:
        """Compute a subtree's characters per tag, penalised for link characters and link tags."""
        if not chars:
            return 0.0
        tags = max(1, tags)
        noise = (
            chars * link_chars / max(1, chars - link_chars) + self.link_share * chars
        )
        base = math.log(max(noise, 1) + math.e)
        return (
            chars
            / tags
            * math.log(chars / max(1, link_chars) * tags / max(1, links), base)
        )

    def _core(self) -> Element:
        """Find the element with the largest density sum, within a titled landmark if there is one.

        Notices next to a short article can make their shared wrapper score highest. If the
        wrapper's child with the largest density sum contains the title, that child is the core.
        """
        elements, titles = self.tree.elements, self.titles
        in_titled_landmark = self.tree.inherited(
            [e.tag in LANDMARK_TAGS and titles[e.index] > 0 for e in elements]
        )
        is_excluded = self.tree.inherited(
            [
                node.tag in _TEXT_BLOCK_TAGS or self.is_furniture[node.index]
                for node in elements
            ]
        )
        core = max(
            (
                node
                for node in elements
                if not (is_excluded[node.index] or node.tag in _TABLE_STRUCTURE_TAGS)
            ),
            key=lambda node: (
                in_titled_landmark[node.index],
                self.sums[node.index],
                node.index,
            ),
        )
        children = [node for node in elements if node.parent is core]
        best_child = max(children, key=lambda node: self.sums[node.index], default=core)
        is_article = titles[best_child.index] and best_child.tag not in _PROSE_TAGS
        return best_child if is_article else core
