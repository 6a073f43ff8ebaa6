"""Set similarity self-join within a single task, using dual traversal of a signature tree.

A set's signature has one bit for each token it shares with another set. Each node stores the bitwise OR of its
descendants' signatures and bounds on their sizes. Together these give an upper bound on the overlap, and therefore the
Jaccard similarity, of any two sets under two nodes. Each bit maps to a single token, so the bound is exact at the leaves.
"""

from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# The indices of two sets and the size of their intersection.
SimilarityEdge = tuple[int, int, int]


@dataclass
class _Node:
    bitmap: int
    fewest_tokens: int
    most_bits: int
    member: int
    leaves: int = 1
    children: tuple["_Node", ...] = ()
    is_one_group: bool = True


class UnionFind:
    """Disjoint sets of labels, each represented by its smallest label."""

    def __init__(self):
        self._above = {}

    def find(self, label: Hashable) -> Hashable:
        """Return the representative of the set containing ``label``."""
        while (parent := self._above.get(label, label)) != label:
            self._above[label] = label = self._above.get(parent, parent)
        return label

    def unite(self, left: Hashable, right: Hashable) -> None:
        """Merge the sets containing the two labels."""
        min_root, max_root = sorted((self.find(left), self.find(right)))
        self._above[max_root] = min_root


def _build_leaves(token_sets: Sequence[np.ndarray]) -> Iterator[_Node]:
    _, token_ids, token_counts = np.unique(
        np.concatenate(token_sets), return_inverse=True, return_counts=True
    )
    # Tokens that occur in only one set all map to bit 0, which is excluded from the signature.
    token_to_bit = np.cumsum(token_counts > 1) * (token_counts > 1)
    bit_indices = token_to_bit[token_ids]
    width = token_to_bit.max() + 1
    start = 0
    for set_index, tokens in enumerate(token_sets):
        flags = np.zeros(width, bool)
        flags[bit_indices[start : start + len(tokens)]] = True
        bitmap = int.from_bytes(np.packbits(flags[1:]))
        yield _Node(bitmap, len(tokens), bitmap.bit_count(), set_index)
        start += len(tokens)


def _build_tree(leaves: Sequence[_Node]) -> _Node:
    if len(leaves) == 1:
        return leaves[0]
    left = _build_tree(leaves[: len(leaves) // 2])
    right = _build_tree(leaves[len(leaves) // 2 :])
    min_tokens = min(left.fewest_tokens, right.fewest_tokens)
    max_bits = max(left.most_bits, right.most_bits)
    return _Node(
        left.bitmap | right.bitmap,
        min_tokens,
        max_bits,
        left.member,
        len(leaves),
        (left, right),
        False,
    )


def find_similar_pairs(
    token_sets: Sequence[np.ndarray],
    min_percent: int,
    labels: Sequence[Hashable],
    components: UnionFind,
) -> Iterator[SimilarityEdge]:
    """Yield pairs of non-empty sets that are at least ``min_percent`` similar and have labels in different components.

    Callers that only need connected components should merge each pair's labels as it is yielded. Nodes already known
    to be connected are then skipped, so 1,000 near-duplicates take about 1,000 comparisons instead of 500,000.
    """

    def are_connected(left: _Node, right: _Node) -> bool:
        both_merged = left.is_one_group and right.is_one_group
        return both_merged and components.find(labels[left.member]) == components.find(
            labels[right.member]
        )

    def find_pairs_between(left: _Node, right: _Node) -> Iterator[SimilarityEdge]:
        overlap = min(
            (left.bitmap & right.bitmap).bit_count(), left.most_bits, right.most_bits
        )
        union_size = (
            max(left.fewest_tokens, overlap)
            + max(right.fewest_tokens, overlap)
            - overlap
        )
        if 100 * overlap < min_percent * union_size or are_connected(left, right):
            return
        larger, smaller = (
            (left, right) if left.leaves >= right.leaves else (right, left)
        )
        if not larger.children:
            yield left.member, right.member, overlap
        for child in larger.children:
            yield from find_pairs_between(child, smaller)

    def find_pairs_within(node: _Node) -> Iterator[SimilarityEdge]:
        if node.children:
            for child in node.children:
                yield from find_pairs_within(child)
            yield from find_pairs_between(*node.children)
            node.is_one_group = are_connected(*node.children)

    # Sorting by signature groups sets with the same lowest tokens under one node, which keeps its bitmap sparse.
    candidates = [
        leaf
        for leaf in _build_leaves(token_sets)
        if 100 * leaf.most_bits >= min_percent * leaf.fewest_tokens
    ]
    if candidates:
        yield from find_pairs_within(
            _build_tree(sorted(candidates, key=lambda leaf: leaf.bitmap))
        )
