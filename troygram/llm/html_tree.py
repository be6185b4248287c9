"""A lenient HTML parser that produces elements and text runs in linear time at any nesting depth."""

import re
from collections import Counter
from html import unescape

# Standard HTML elements, grouped by parsing and layout behaviour.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)

# The innermost open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_DOCUMENT_STRUCTURE_TAGS = frozenset(["html", "head", "body"])
_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) (?:>|\Z)
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# Numeric references longer than any code point, which can exceed Python's int conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Element:
    """An HTML element. ``block`` is the index of the nearest block-level ancestor or self."""

    __slots__ = ("index", "tag", "attributes", "parent", "block")

    def __init__(self, index: int, tag: str, attributes: str, parent: "Element | None"):
        self.index = index
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.block = index if tag in BLOCK_TAGS else parent.block


class HtmlTree:
    """A parsed page: elements in document order, body first, and (element index, line, text) runs.

    A new line starts at every ``<br>`` and at both ends of a block.
    """

    def __init__(self, elements: list[Element], runs: list[tuple[int, int, str]]):
        self.elements, self.runs = elements, runs
        self.own_chars = [0] * len(elements)
        for element_index, _, text in runs:
            self.own_chars[element_index] += len(text.strip())

    def totals(self, values: list[int]) -> list[int]:
        """Return the sum of ``values`` over each element and its descendants."""
        totals = list(values)
        for node in self.elements[:0:-1]:
            totals[node.parent.index] += totals[node.index]
        return totals

    def titles(self, ignored: list[bool]) -> list[int]:
        """Count non-ignored titles per subtree: every h1, or the first h2 if there is no h1."""
        candidates = [node for node in self.elements if not ignored[node.index]]
        title_nodes = {node for node in candidates if node.tag == "h1"}
        title_nodes = title_nodes or {
            next((node for node in candidates if node.tag == "h2"), None)
        }
        return self.totals([node in title_nodes for node in self.elements])

    def inherited(self, flags: list[bool]) -> list[bool]:
        """Return whether each element or any of its ancestors is flagged."""
        flags = list(flags)
        for node in self.elements[1:]:
            flags[node.index] |= flags[node.parent.index]
        return flags


def parse_html(html: str) -> HtmlTree:
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    elements = [Element(0, "body", "", None)]
    stack = elements[:]
    open_counts = Counter()
    runs = []
    line = 0
    position = 0

    def close_tag(tag: str) -> None:
        while True:
            closed_tag = stack.pop().tag
            open_counts[closed_tag] -= 1
            if closed_tag == tag:
                return

    while position < len(html):
        match = _MARKUP.search(html, position)
        if text := html[position : match.start() if match else None]:
            text = (
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            runs.append((stack[-1].index, line, text))
        if not match:
            break
        position, (is_end_tag, tag, attributes) = match.end(), match.groups()
        if not tag or (tag := tag.lower()) in _DOCUMENT_STRUCTURE_TAGS:
            continue
        is_self_closing = attributes.endswith(('"/', "'/", " /")) or attributes == "/"
        line += tag in BLOCK_TAGS or tag == "br"
        if is_end_tag:
            if open_counts[tag]:
                close_tag(tag)
        elif tag in RAW_TEXT_TAGS:
            if not is_self_closing:
                position = _RAW_TEXT_ENDS[tag].search(html, position).start()
        else:
            if tag in BLOCK_TAGS:
                tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
                while (
                    block_tag := elements[stack[-1].block].tag
                ) == "p" or block_tag in tags_to_close:
                    close_tag(block_tag)
            elif tag == "a" and open_counts[tag]:
                close_tag(tag)
            elements.append(Element(len(elements), tag, attributes, stack[-1]))
            if tag not in VOID and (
                tag in BLOCK_TAGS or tag == "a" or not is_self_closing
            ):
                stack.append(elements[-1])
                open_counts[tag] += 1
    return HtmlTree(elements, runs)
