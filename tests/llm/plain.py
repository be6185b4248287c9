"""Brute-force reference implementations shared across tests."""

import re
from collections.abc import Hashable, Iterable

from xxhash import xxh64_intdigest


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus_order(row: tuple) -> tuple:
    """Return a sort key that orders by id (nulls last), then by the signed hash of the text."""
    doc_id, text = row
    return (
        doc_id is None,
        doc_id or 0,
        xxh64_intdigest((text or "").encode(), 42) ^ 2**63,
    )


def components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        smaller, larger = sorted(
            [component_by_node[left], component_by_node[right]], key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {node: frozenset(component) for node, component in component_by_node.items()}
