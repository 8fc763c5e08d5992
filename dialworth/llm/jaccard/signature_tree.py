"""Signature trees over a block's shingle sets, and the dual-tree traversal that finds similar pairs.

A leaf stores one set as a bitmap. An internal node stores the OR of its children's bitmaps and the
range of their sizes. The number of bits two nodes have in common is an upper bound on the overlap
of any two sets below them, so a pair of subtrees can be pruned at once.

Each shingle that can be shared has a dedicated bit, so the bound is exact for two leaves.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dialworth.llm.batches import from_binary
from dialworth.session import register_module_by_value

register_module_by_value(__name__)

FANOUT = 4
_WORDS_PER_CHUNK = 2**18

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Level:
    """The nodes at one tree depth. The children of node ``i`` start at index ``i * FANOUT``."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> "Level":
        child_offsets = np.arange(0, len(self), FANOUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, child_offsets),
            np.minimum.reduceat(self.smallest, child_offsets),
            np.maximum.reduceat(self.largest, child_offsets),
        )


def build_tree(bitmaps: np.ndarray, sizes: np.ndarray, capacity: int) -> list[Level]:
    """Build a tree tall enough for ``capacity`` leaves and return its levels, root first."""
    levels = [Level(bitmaps, sizes, sizes)]
    while FANOUT ** (len(levels) - 1) < capacity:
        levels.append(levels[-1].parents())
    return levels[::-1]


def find_similar_pairs(
    left: list[Level], right: list[Level], threshold: Fraction
) -> Pairs:
    """Return similar leaf pairs from two trees of equal height. Pass one tree twice to self-join."""
    a = b = np.zeros(1, np.int64)
    child_a, child_b = np.divmod(np.arange(FANOUT**2), FANOUT)
    for left_level, right_level in zip(left, right, strict=True):
        a = (a[:, None] * FANOUT + child_a).ravel()
        b = (b[:, None] * FANOUT + child_b).ravel()
        is_valid = (a < len(left_level)) & (b < len(right_level))
        if left is right:
            is_valid &= a < b if left_level is left[-1] else a <= b
        a, b = prune(left_level, a[is_valid], right_level, b[is_valid], threshold)
    return a, b


def prune(
    left: Level, a: np.ndarray, right: Level, b: np.ndarray, threshold: Fraction
) -> Pairs:
    """Keep the node pairs whose upper bound on overlap can meet the similarity threshold."""

    def can_meet_threshold(overlap: np.ndarray) -> np.ndarray:
        sizes = np.maximum(left.smallest[a], overlap) + np.maximum(
            right.smallest[b], overlap
        )
        return (
            overlap * threshold.denominator >= (sizes - overlap) * threshold.numerator
        )

    overlap = np.minimum(left.largest[a], right.largest[b])
    is_candidate = can_meet_threshold(overlap)
    a, b, overlap = a[is_candidate], b[is_candidate], overlap[is_candidate]

    chunk_size = _WORDS_PER_CHUNK // left.bitmaps.shape[1] + 1
    for start in range(0, len(a), chunk_size):
        chunk = slice(start, start + chunk_size)
        popcounts = np.bitwise_count(left.bitmaps[a[chunk]] & right.bitmaps[b[chunk]])
        overlap[chunk] = np.minimum(
            overlap[chunk], popcounts.sum(axis=1, dtype=np.int64)
        )
    is_candidate = can_meet_threshold(overlap)
    return a[is_candidate], b[is_candidate]


def link_blocks(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Find the links between blocks ``low`` and ``high``, or within the block if they are equal.

    Pairs are aggregated within the task. Each linked set yields one row: ``doc_id``, ``root`` (the
    smallest id in its local component) and ``n_links``, which counts every copy of a matching set.
    """
    sets = sets.sort_by(
        [(name, "ascending") for name in ("block", "neighborhood", "n_shingles")]
    )
    ids, sizes, copies = (
        sets[name].to_numpy() for name in ("doc_id", "n_shingles", "copies")
    )
    bitmaps = _build_leaf_bitmaps(from_binary(sets["shingles"], np.uint64), sizes)

    if sets["low"][0] == sets["high"][0]:
        tree = build_tree(bitmaps, sizes, len(ids))
        a, b = find_similar_pairs(tree, tree, threshold)
    else:
        n_low = pc.sum(pc.equal(sets["block"], sets["low"])).as_py()
        low_tree = build_tree(bitmaps[:n_low], sizes[:n_low], len(ids))
        high_tree = build_tree(bitmaps[n_low:], sizes[n_low:], len(ids))
        a, b = find_similar_pairs(low_tree, high_tree, threshold)
        b += n_low

    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, a, copies[b])
    np.add.at(n_links, b, copies[a])
    roots = _find_component_roots(ids, a, b)
    return pa.table({"doc_id": ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _build_leaf_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one row of 64-bit words per set, with a bit for each shingle found in multiple sets."""
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    set_idx = np.repeat(np.arange(len(sizes)), sizes)[is_shared[codes]]
    bits = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    bitmaps = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (set_idx, bits // 64), np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    return bitmaps


def _find_component_roots(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest id in each set's connected component, given the edges ``a, b``."""
    sorted_ids, positions = np.unique(ids, return_inverse=True)
    roots = np.arange(len(ids))
    a, b = positions[a], positions[b]
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return sorted_ids[roots[positions]]
