"""Jaccard similarity self-join over one tile of sets, using a prefix tree.

Tokens are sorted in the same order in every set, so similar sets share a path from the root. All
sets traverse the tree together as probes, and the overlap computed on an edge is reused for its
whole subtree. A probe is pruned once matching all remaining tokens could not reach the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np

# Maximum tokens per edge, so that probes can be pruned early on long paths.
_EDGE_TOKENS = 256


@dataclass
class Node:
    """A tree node whose sets (``below``) share a prefix of ``depth`` tokens ending in ``edge``."""

    below: np.ndarray
    depth: int
    edge: np.ndarray
    children: list[Node] = field(default_factory=list)


def build_prefix_tree(paths: Sequence[np.ndarray]) -> Node:
    """Build a path-compressed prefix tree from token arrays sorted in ascending order."""
    root = Node(np.arange(len(paths)), 0, np.empty(0, dtype=np.int64))
    stack = [root]
    while stack:
        node = stack.pop()
        depth = node.depth
        next_tokens = sorted(
            (paths[i][depth], i) for i in node.below if len(paths[i]) > depth
        )
        for _, branch in groupby(next_tokens, lambda entry: entry[0]):
            set_ids = [i for _, i in branch]
            max_depth = min(depth + _EDGE_TOKENS, *(len(paths[i]) for i in set_ids))
            segments = np.array([paths[i][depth:max_depth] for i in set_ids])
            prefix_length = int(
                np.append((segments == segments[0]).all(axis=0), False).argmin()
            )
            node.children.append(
                Node(
                    np.array(set_ids),
                    depth + prefix_length,
                    segments[0, :prefix_length].copy(),
                )
            )
        stack += node.children
    return root


def merge_similar_sets(
    paths: Sequence[np.ndarray],
    sizes: np.ndarray,
    labels: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    """Return component labels after merging sets with at least ``threshold_pct`` similarity.

    Merged components take their smallest label. ``paths`` may omit tokens unique to one set, but
    ``sizes`` includes them. Sets with the same label are already connected and are not compared.
    """
    labels = labels.copy()
    lengths = np.array([len(path) for path in paths])
    ends = np.cumsum(lengths)
    vocabulary, ranks = np.unique(np.concatenate(paths), return_inverse=True)
    # Encode (set, token) pairs as sorted integer keys, so that one search covers all probes.
    set_offsets = np.arange(len(paths)) * len(vocabulary)
    token_keys = np.repeat(set_offsets, lengths) + ranks

    def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return 100 * overlap >= threshold_pct * (total_size - overlap)

    root = build_prefix_tree(np.split(ranks, ends[:-1]))
    stack = [
        (child, root.below, np.zeros(len(paths), dtype=int)) for child in root.children
    ]
    while stack:
        node, probes, overlap = stack.pop()
        subtree_labels = labels[node.below]
        if subtree_labels.min() == subtree_labels.max():
            in_other_component = labels[probes] != subtree_labels[0]
            probes, overlap = probes[in_other_component], overlap[in_other_component]
        if not len(probes):
            continue
        search_keys = set_offsets[probes, None] + node.edge
        positions = np.searchsorted(token_keys, search_keys, side="right")
        overlap = overlap + (token_keys[positions - 1] == search_keys).sum(axis=1)
        remaining = np.minimum(
            ends[probes] - positions[:, -1], lengths[node.below].max() - node.depth
        )
        can_match = meets_threshold(
            overlap + remaining, sizes[probes] + sizes[node.below].min()
        )
        probes, overlap = probes[can_match], overlap[can_match]
        for set_id in node.below[lengths[node.below] == node.depth]:
            matched_labels = labels[
                [
                    set_id,
                    *probes[meets_threshold(overlap, sizes[probes] + sizes[set_id])],
                ]
            ]
            labels[(labels[:, None] == matched_labels).any(axis=1)] = (
                matched_labels.min()
            )
        stack += [(child, probes, overlap) for child in node.children]
    return labels
