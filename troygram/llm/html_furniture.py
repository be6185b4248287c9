"""Markup-based detection of HTML boilerplate, regardless of text density.

Text density cannot distinguish a long comment or notice from an article paragraph, but the markup
usually can.
"""

import re
from collections import defaultdict

from troygram.llm.html_tree import HEADING_TAGS, Element, HtmlTree

LANDMARK_TAGS = frozenset(["article", "main"])

_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer label menu nav object select svg template
    video""".split()
)
# Common keywords in the class, id or role of boilerplate elements.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disqus foot
    footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo recommended related replies reply search share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
# A name containing one of these describes a layout or topic, e.g. "has-sidebar" or "tag-cookies".
_QUALIFIERS = frozenset("category has no tag with without".split())
_ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "layout", "main", "page"}
_MAX_BYLINE_CHARS = 60
# Common comment section headings in English, German, French and Spanish.
_THREAD_HEADING = re.compile(
    r"[\W\d]*+(reader )?(comments?|replies|responses|kommentare|commentaires|comentarios)[\W\d]*+",
    re.IGNORECASE,
)

_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME = re.compile(r"\d[a-zA-Z]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def find_boilerplate(tree: HtmlTree) -> list[bool]:
    """Flag elements with boilerplate markup and comment threads, excluding content wrappers."""
    char_counts = tree.totals(tree.own_chars)
    main_counts, article_counts, title_counts = (
        tree.totals([node.tag == tag for node in tree.elements])
        for tag in ("main", "article", "h1")
    )
    in_landmark = tree.inherited([node.tag in LANDMARK_TAGS for node in tree.elements])

    def has_boilerplate_markup(node: Element) -> bool:
        index = node.index
        if node.tag in _BOILERPLATE_TAGS or not (
            node.attributes or node.tag in ("header", "form")
        ):
            return node.tag in _BOILERPLATE_TAGS and not main_counts[index]
        words, is_excluded = _extract_labels(node)
        text_fraction = char_counts[index] / max(1, char_counts[0])
        wraps_article = title_counts[index] or (
            article_counts[index] == article_counts[0] == 1 and not title_counts[0]
        )
        if (
            main_counts[index]
            or (wraps_article and text_fraction > 0.5)
            or (node.tag == "form" and text_fraction > 0.9)
        ):
            return is_excluded
        if node.tag == "header" or "header" in words:
            is_excluded |= not (in_landmark[index] or words & _ARTICLE_WORDS)
        block = tree.elements[node.block]
        is_inline_text = (
            block.tag == "p" and block is not node and not words <= _BOILERPLATE_WORDS
        )
        is_text = is_inline_text or block.tag == "pre"
        return (
            is_excluded
            or node.tag == "form"
            or bool(words & _BOILERPLATE_WORDS and not is_text)
        )

    markup_flags = list(map(has_boilerplate_markup, tree.elements))
    for logo in _find_logo_headings(tree, char_counts):
        markup_flags[logo] = True
    for wrapper in _find_content_wrappers(tree, char_counts, markup_flags):
        markup_flags[wrapper] = False
    is_boilerplate = tree.inherited(markup_flags)
    for thread in _find_comment_threads(tree, char_counts, tree.titles(is_boilerplate)):
        is_boilerplate[thread] = True
    return tree.inherited(is_boilerplate)


def get_tag_and_class(node: Element) -> tuple[str, str | None]:
    return node.tag, _parse_attributes(node).get("class")


def _find_logo_headings(tree: HtmlTree, char_counts: list[int]) -> list[int]:
    """Return the indices of headings that contain only a link to the site's home page."""
    return [
        node.block
        for node in tree.elements
        if node.tag == "a"
        and tree.elements[node.block].tag in HEADING_TAGS
        and char_counts[node.index] == char_counts[node.block]
        and _parse_attributes(node).get("href") == "/"
    ]


def _find_content_wrappers(
    tree: HtmlTree, char_counts: list[int], markup_flags: list[bool]
) -> list[int]:
    """Return the indices of flagged elements that wrap the article, e.g. "post comments-open".

    Removing them would leave the page without an article. A wrapper is mostly paragraph text and
    either has a content-like class or id, or is a form enclosing most of the page.
    """

    def is_wrapper_candidate(node: Element) -> bool:
        is_page_form = (
            node.tag == "form" and 2 * char_counts[node.index] > char_counts[0]
        )
        is_content = node.tag in ("article", "div", "section") and _has_content_name(
            node
        )
        return (is_page_form or is_content) and not _extract_labels(node)[1]

    candidates = [
        node.index
        for node in tree.elements
        if markup_flags[node.index] and is_wrapper_candidate(node)
    ]
    if not candidates:
        return []
    nodes = list(zip(tree.elements, tree.own_chars))
    paragraph_chars = tree.totals([size * (node.tag == "p") for node, size in nodes])
    is_excluded = tree.inherited(
        [markup_flags[e.index] or e.tag in {"a", *HEADING_TAGS} for e, _ in nodes]
    )
    remaining_chars = sum(size for node, size in nodes if not is_excluded[node.index])
    title_counts = tree.titles([False] * len(nodes))
    return [
        index
        for index in candidates
        if paragraph_chars[index]
        > max(char_counts[index] / 2, remaining_chars, 2 * _MAX_BYLINE_CHARS)
        and (
            remaining_chars < _MAX_BYLINE_CHARS
            or title_counts[index] == title_counts[0] > 0
        )
    ]


def _has_content_name(node: Element) -> bool:
    """Check for a content class or id, e.g. "page" or "content-sidebar-wrap", not "page-footer"."""
    attributes = _parse_attributes(node)
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        is_layout_name = _QUALIFIERS.intersection(words) or words[:2] == [
            "content",
            "sidebar",
        ]
        if (
            words
            and words[0] in _CONTENT_WORDS
            and (is_layout_name or _BOILERPLATE_WORDS.isdisjoint(words))
        ):
            return True
    return False


def _find_comment_threads(
    tree: HtmlTree, char_counts: list[int], title_counts: list[int]
) -> list[int]:
    """Find elements after the title that have a comments heading or repeated posts with bylines."""
    first_text_elements, threads = {}, []
    for element_index, _, text in tree.runs:
        node = text_element = tree.elements[element_index]
        if (
            text_element.tag in HEADING_TAGS
            and text_element.parent not in first_text_elements
        ):
            if _THREAD_HEADING.fullmatch(text):
                threads.append(text_element.parent.index)
        while node and node not in first_text_elements and not text.isspace():
            first_text_elements[node], node = text_element, node.parent

    post_sizes = defaultdict(list)
    for node, text_element in first_text_elements.items():
        size = char_counts[node.index]
        byline_chars = char_counts[text_element.index]
        is_prose = tree.elements[text_element.block].tag in {
            "p",
            "td",
            "th",
            *HEADING_TAGS,
        }
        has_byline = text_element is not node and byline_chars < min(
            _MAX_BYLINE_CHARS, size / 2
        )
        if (
            node.tag in ("article", "div")
            and has_byline
            and (text_element.attributes or not is_prose)
        ):
            post_sizes[
                node.parent.index,
                get_tag_and_class(node),
                get_tag_and_class(text_element),
            ].append(size)
    for (parent, *_), sizes in post_sizes.items():
        if len(sizes) > 1 and sum(sizes) > 0.9 * char_counts[parent]:
            threads.append(parent)

    title_index = max(
        (index for index, count in enumerate(title_counts) if count),
        default=len(title_counts),
    )
    return [thread for thread in threads if thread > title_index]


def _parse_attributes(node: Element) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(node.attributes)
    }


def _extract_labels(node: Element) -> tuple[set[str], bool]:
    """Return the words in an element's class, id and role, and whether the element is hidden."""
    attributes, words = _parse_attributes(node), set()
    # Ignore a heading's id, since it is usually generated from the heading text.
    keys = ("class", "role") if node.tag in HEADING_TAGS else ("class", "role", "id")
    for name in " ".join(attributes.get(key, "") for key in keys).split():
        parts = {word.lower() for word in _NAME_WORD.findall(name)}
        if not (parts & _QUALIFIERS or _GENERATED_NAME.search(name)):
            words |= parts
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return words, is_hidden or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
