"""Segmentation lattices for a batch of words over a subword vocabulary.

A word is a lowercased run of letters with a leading space, encoded as UTF-8. Its lattice has a node
at each byte boundary and an edge for each piece that occurs in it. The forward algorithm sums the
probabilities of all paths; forward-backward also gives each piece's expected count (Kudo, 2018).
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dialworth.llm.batches import (
    Words,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from dialworth.session import register_module_by_value

register_module_by_value(__name__)

# Longer runs of letters are scored in segments of this many bytes to avoid underflow.
SEGMENT_BYTES = 32

_SEGMENTS_PER_BATCH = 8192


def read_pieces(path: str) -> list[bytes]:
    """Read the pieces of a byte-level vocabulary in tiktoken format."""
    lines = Path(path).read_bytes().splitlines()
    pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
    return sorted((pieces | {bytes([byte]) for byte in range(256)}) - {b""})


def extract_letter_runs(words: pa.Array) -> Words:
    """Extract lowercased runs of letters, including their combining marks, from each word."""
    letters_only = pc.replace_substring_regex(words, r"(?:^\pM|[^\pL\pM])\PL*", " ")
    return Words.of(pc.utf8_lower(letters_only))


@dataclass(frozen=True)
class PieceTrie:
    """An array-backed trie. ``steps`` holds the transition key ``256 * parent + byte`` from node 1 on.

    Node 0 is the root. ``pieces`` holds the id of the piece that ends at each node, or -1 if none.
    """

    steps: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "PieceTrie":
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        # Breadth-first order keeps the transition keys sorted for binary search.
        ordered = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(ordered)}
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        return cls(
            np.array(
                [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in ordered[1:]]
            ),
            np.array([piece_ids.get(prefix, -1) for prefix in ordered]),
        )

    def occurrences(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, length and id of each piece in ``data`` within ``max_lengths[start]``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches, length = [], 0
        while len(starts):
            keys = 256 * nodes + data[starts + length]
            positions = np.minimum(
                np.searchsorted(self.steps, keys), len(self.steps) - 1
            )
            exists = self.steps[positions] == keys
            starts = starts[exists]
            nodes = positions[exists] + 1
            length = length + 1
            terminals = np.flatnonzero(self.pieces[nodes] >= 0)
            matches.append(
                (
                    starts[terminals],
                    np.full(len(terminals), length),
                    self.pieces[nodes[terminals]],
                )
            )
            can_extend = max_lengths[starts] > length
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return tuple(np.concatenate(parts) for parts in zip(*matches, strict=True))


@dataclass(frozen=True)
class Lattice:
    """The concatenated lattices of a batch of segments.

    Segment ``i`` belongs to ``words[i]`` and spans nodes ``firsts[i]`` to ``lasts[i]``. Each layer
    holds the edges ``(starts, ends, pieces)`` that start at the same byte offset.
    """

    words: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    layers: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def forward(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each node's total probability over all paths from its segment's first node."""
        alpha = np.zeros(self.lasts[-1] + 1)
        alpha[self.firsts] = 1
        for starts, ends, pieces in self.layers:
            alpha[ends] += alpha[starts] * probabilities[pieces]
        return alpha

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by ``word_counts``."""
        alpha = self.forward(probabilities)
        beta = np.zeros(self.lasts[-1] + 1)
        beta[self.lasts] = word_counts[self.words] / alpha[self.lasts]
        counts = np.zeros(len(probabilities))
        for starts, ends, pieces in reversed(self.layers):
            edge_beta = beta[ends] * probabilities[pieces]
            np.add.at(beta, starts, edge_beta)
            np.add.at(counts, pieces, alpha[starts] * edge_beta)
        return counts


def build_lattices(trie: PieceTrie, words: pa.Array) -> Iterator[Lattice]:
    """Yield lattices for all words, in batches with a bounded number of segments."""
    encoded = pc.binary_replace_slice(words.cast(pa.binary()), 0, 0, " ")
    data = from_binary(encoded, np.uint8)
    n_bytes = pc.binary_length(encoded).to_numpy()
    n_segments = -(-n_bytes // SEGMENT_BYTES)
    word_idx = np.repeat(np.arange(len(words)), n_segments)
    offsets_in_word = (
        concat_ranges(np.zeros(len(words), np.int64), n_segments) * SEGMENT_BYTES
    )
    lengths = np.minimum(n_bytes[word_idx] - offsets_in_word, SEGMENT_BYTES)
    offsets = lengths_to_offsets(lengths)
    for start in range(0, len(word_idx), _SEGMENTS_PER_BATCH):
        end = min(start + _SEGMENTS_PER_BATCH, len(word_idx))
        segments = data[offsets[start] : offsets[end]]
        yield _build(trie, segments, lengths[start:end], word_idx[start:end])


def log_likelihoods(
    trie: PieceTrie, probabilities: np.ndarray, words: pa.Array
) -> np.ndarray:
    """Return word-by-language log-likelihoods, given one row of ``probabilities`` per language."""
    scores = np.zeros((len(probabilities), len(words)))
    for lattice in build_lattices(trie, words):
        for language_scores, piece_probs in zip(scores, probabilities, strict=True):
            np.add.at(
                language_scores,
                lattice.words,
                np.log(lattice.forward(piece_probs)[lattice.lasts]),
            )
    return scores.T


def _build(
    trie: PieceTrie, data: np.ndarray, lengths: np.ndarray, word_idx: np.ndarray
) -> Lattice:
    offsets = lengths_to_offsets(lengths)
    segment_ids = np.arange(len(lengths))
    byte_to_segment = np.repeat(segment_ids, lengths)
    depth = np.arange(len(data)) - offsets[byte_to_segment]
    starts, piece_lengths, pieces = trie.occurrences(
        data, lengths[byte_to_segment] - depth
    )

    order = np.argsort(depth[starts].astype(np.uint8), kind="stable")
    starts, piece_lengths, pieces = starts[order], piece_lengths[order], pieces[order]
    # A segment of n bytes has n + 1 nodes.
    nodes = starts + byte_to_segment[starts]
    layers = [
        (nodes[a:b], nodes[a:b] + piece_lengths[a:b], pieces[a:b])
        for a, b in pairwise(find_run_offsets(depth[starts]))
    ]
    return Lattice(
        word_idx, offsets[:-1] + segment_ids, offsets[1:] + segment_ids, layers
    )
