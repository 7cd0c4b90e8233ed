"""Signature trees for an exact Jaccard join of two bounded-size blocks of sets within one task.

Each token in the blocks maps to one bit. A leaf is the bitmap of one set; an internal node stores
the OR of its children's bitmaps and their size range. The popcount of the AND of two nodes is an
upper bound on the overlap between any two sets in their subtrees, and is exact at the leaves.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from musterkit.llm.texts import lengths_to_offsets

FAN_OUT = 4
WORDS_PER_STEP = 2**18


class TreeLevel(NamedTuple):
    """The nodes at one depth of a tree. The children of node i start at index ``FAN_OUT * i``."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


class SimilarPairs(NamedTuple):
    """Pairs of similar sets, identified by their input indices."""

    left: np.ndarray
    right: np.ndarray
    overlap: np.ndarray


def join_blocks(
    tokens: np.ndarray,
    lengths: np.ndarray,
    sizes: np.ndarray,
    block_ids: np.ndarray,
    threshold: Fraction,
) -> SimilarPairs:
    """Find the pairs whose Jaccard similarity is at least ``threshold``.

    ``tokens`` holds the flattened sets, and ``lengths`` the token count of each. A set may omit
    tokens that are unique to it, so ``sizes`` gives its full size. If ``block_ids`` contains two
    distinct blocks, they are joined with each other; a single block is self-joined.
    """
    bitmaps = build_token_bitmaps(tokens, lengths)
    # Similar sets tend to share their minimum token, so sorting by it puts them in adjacent leaves.
    order = np.lexsort(
        (sizes, np.minimum.reduceat(tokens, lengths_to_offsets(lengths)[:-1]))
    )
    sides = [order[block_ids[order] == block_id] for block_id in np.unique(block_ids)]
    height = 0
    while FAN_OUT**height < max(map(len, sides)):
        height += 1
    trees = [build_tree(bitmaps[side], sizes[side], height) for side in sides]
    pairs = traverse(trees[0], trees[-1], threshold)
    return SimilarPairs(sides[0][pairs.left], sides[-1][pairs.right], pairs.overlap)


def build_token_bitmaps(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build one row of 64-bit words per set, with a bit for each token in two or more sets."""
    _, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    bits = (np.cumsum(is_shared) - 1)[codes][is_shared[codes]]
    set_idx = np.repeat(np.arange(len(lengths)), lengths)[is_shared[codes]]
    bitmaps = np.zeros((len(lengths), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (set_idx, bits // 64), np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    return bitmaps


def build_tree(bitmaps: np.ndarray, sizes: np.ndarray, height: int) -> list[TreeLevel]:
    """Build a tree over the given leaves and return its levels, root first."""
    levels = [TreeLevel(bitmaps, sizes, sizes)]
    for _ in range(height):
        children = levels[-1]
        starts = np.arange(0, len(children.bitmaps), FAN_OUT)
        levels.append(
            TreeLevel(
                np.bitwise_or.reduceat(children.bitmaps, starts),
                np.minimum.reduceat(children.smallest, starts),
                np.maximum.reduceat(children.largest, starts),
            )
        )
    return levels[::-1]


def traverse(
    left_tree: list[TreeLevel], right_tree: list[TreeLevel], threshold: Fraction
) -> SimilarPairs:
    """Traverse two trees level by level, pruning node pairs that cannot reach ``threshold``."""
    left = right = np.zeros(1, np.int64)
    for depth, (left_level, right_level) in enumerate(
        zip(left_tree, right_tree, strict=True)
    ):
        if depth:
            left, right = _expand_child_pairs(
                left, right, len(left_level.bitmaps), len(right_level.bitmaps)
            )
        if left_tree is right_tree:
            is_canonical = (
                left < right if depth == len(left_tree) - 1 else left <= right
            )
            left = left[is_canonical]
            right = right[is_canonical]
        overlap = _common_bits(left_level.bitmaps, right_level.bitmaps, left, right)
        overlap = np.minimum(
            overlap, np.minimum(left_level.largest[left], right_level.largest[right])
        )
        min_union = (
            np.maximum(left_level.smallest[left], overlap)
            + np.maximum(right_level.smallest[right], overlap)
            - overlap
        )
        is_candidate = (
            overlap * threshold.denominator >= min_union * threshold.numerator
        )
        left = left[is_candidate]
        right = right[is_candidate]
        overlap = overlap[is_candidate]
    return SimilarPairs(left, right, overlap)


def _expand_child_pairs(
    left: np.ndarray, right: np.ndarray, n_left: int, n_right: int
) -> tuple[np.ndarray, np.ndarray]:
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    left = (FAN_OUT * left[:, None] + left_child).ravel()
    right = (FAN_OUT * right[:, None] + right_child).ravel()
    in_bounds = (left < n_left) & (right < n_right)
    return left[in_bounds], right[in_bounds]


def _common_bits(
    ours: np.ndarray, theirs: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    counts = np.empty(len(left), np.int64)
    chunk_size = max(1, WORDS_PER_STEP // ours.shape[1])
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        counts[chunk] = np.bitwise_count(ours[left[chunk]] & theirs[right[chunk]]).sum(
            axis=1
        )
    return counts
