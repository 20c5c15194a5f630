"""Forward algorithm over all segmentations of words into pieces from a fixed vocabulary.

A word's lattice has a node before each byte and an edge for each piece that occurs in it. Lattices for many words are
batched together, longest first, so that each step of the algorithm is a single vectorized operation.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from marketmart.llm.arrays import (
    get_bytes_and_offsets,
    sizes_to_offsets,
    batch_slices,
    get_segment_positions,
)

# Long runs of text without whitespace are scored in full, in parts of about this many bytes (see ``_find_part_starts``).
PART_BYTES = 1024

# Approximate limit on the number of values a lattice stores for its nodes and edges.
MAX_LATTICE_CELLS = 2**22


class Vocabulary:
    """Byte-level trie of subword pieces. Every single byte is also a piece, so any text can be segmented."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.pieces = list(
            dict.fromkeys([*(bytes([byte]) for byte in range(256)), *pieces])
        )
        transitions: dict[int, int] = {}
        terminal_states = []
        for piece in self.pieces:
            state = 0
            for byte in piece:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            terminal_states.append(state)
        self._steps = pd.Index(list(transitions))
        self.piece_at = np.full(len(transitions) + 1, -1)
        self.piece_at[terminal_states] = np.arange(len(terminal_states))
        self._is_inner_pair = np.zeros(2**16, bool)
        self._is_inner_pair[
            [
                left << 8 | right
                for piece in self.pieces
                for left, right in pairwise(piece)
            ]
        ] = True

    @classmethod
    def from_sentencepiece(cls, model: bytes) -> "Vocabulary":
        """Build a vocabulary from the non-special pieces of a SentencePiece model, ignoring its scores."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        special_checks = processor.is_control, processor.is_unknown, processor.is_byte
        regular_ids = (
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        )
        return cls(
            processor.id_to_piece(piece_id).replace("▁", " ").encode()
            for piece_id in regular_ids
        )

    def advance(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each trie state by one byte, returning zero where no transition exists."""
        return self._steps.get_indexer(states << 8 | next_bytes) + 1

    def may_span(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return whether any piece contains the byte pair that straddles each position."""
        return self._is_inner_pair[
            data[positions - 1].astype(np.intp) << 8 | data[positions]
        ]


def log_likelihoods(
    vocabulary: Vocabulary, words: pa.Array, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute each word's log-likelihood, marginalized over segmentations, for each column of ``log_probabilities``."""
    totals = np.zeros((len(words), log_probabilities.shape[1]), order="F")
    for lattice in _build_lattices(vocabulary, words, log_probabilities.shape[1]):
        for word_scores, part_scores in zip(
            totals.T,
            lattice.forward(log_probabilities)[lattice.last_nodes].T,
            strict=True,
        ):
            np.add.at(word_scores, lattice.word, part_scores)
    return totals


def expected_counts(
    vocabulary: Vocabulary,
    words: pa.Array,
    word_counts: np.ndarray,
    log_probabilities: np.ndarray,
) -> np.ndarray:
    """Compute the expected count of each piece over all segmentations, weighting words by ``word_counts``."""
    piece_counts = np.zeros(len(log_probabilities))
    for lattice in _build_lattices(vocabulary, words, columns=1):
        log_alpha = lattice.forward(np.ascontiguousarray(log_probabilities))
        # Backward pass: starting from the final nodes, distribute each node's expected count over its incoming edges.
        node_counts = np.zeros_like(log_alpha)
        node_counts[lattice.last_nodes] = word_counts[lattice.word]
        for source, target, piece_ids in reversed(lattice.edges):
            edge_counts = node_counts[target] * np.exp(
                log_alpha[source] + log_probabilities[piece_ids] - log_alpha[target]
            )
            node_counts[source] += edge_counts
            np.add.at(piece_counts, piece_ids, edge_counts)
    return piece_counts


class _Lattice:
    """Batched lattices for the byte ranges delimited by ``bounds``. ``word_indices`` maps each range to its word."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        bounds: np.ndarray,
        word_indices: np.ndarray,
    ) -> None:
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        nodes_per_position = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        self._first_node = sizes_to_offsets(nodes_per_position)
        self.word = word_indices[order]
        self.last_nodes = self._first_node[lengths[order]] + np.arange(len(order))
        self.edges = list(
            self._find_edges(vocabulary, data, bounds[order], nodes_per_position)
        )

    def forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log of the total probability of all paths to each node."""
        log_alpha = np.full(
            (self._first_node[-1], *log_probabilities.shape[1:]), -np.inf
        )
        log_alpha[: self._first_node[1]] = 0
        for source, target, piece_ids in self.edges:
            log_alpha[target] = np.logaddexp(
                log_alpha.take(target, 0),
                log_alpha.take(source, 0) + log_probabilities.take(piece_ids, 0),
            )
        return log_alpha

    def _find_edges(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        starts: np.ndarray,
        nodes_per_position: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield edges grouped by start and end position, in ascending end order. A trie traversal starts at every byte."""
        traversals = []
        for end, count in enumerate(nodes_per_position[1:], 1):
            next_bytes = data[starts[:count] + end - 1]
            current = [
                *traversals,
                (end - 1, np.arange(count), np.zeros(count, np.int64)),
            ]
            traversals = []
            for begin, part_indices, states in current:
                part_indices = part_indices[: np.searchsorted(part_indices, count)]
                states = vocabulary.advance(
                    states[: len(part_indices)], next_bytes[part_indices]
                )
                piece_ids = vocabulary.piece_at[states]
                terminal = np.flatnonzero(piece_ids >= 0)
                active = np.flatnonzero(states)
                if len(terminal):
                    matched = part_indices[terminal]
                    yield self._first_node[begin] + matched, self._first_node[
                        end
                    ] + matched, piece_ids[terminal]
                if len(active):
                    traversals.append((begin, part_indices[active], states[active]))


def _build_lattices(
    vocabulary: Vocabulary, words: pa.Array, columns: int
) -> Iterator[_Lattice]:
    """Yield size-bounded lattices for the words, each lowercased and prefixed with a space as the word-start marker."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise("", pc.utf8_lower(words.cast(pa.string())), " ")
    )
    word_indices, starts = _find_part_starts(vocabulary, data, offsets)
    bounds = np.append(starts, len(data))
    for batch in batch_slices(np.diff(bounds), MAX_LATTICE_CELLS // (10 + columns)):
        yield _Lattice(
            vocabulary, data, bounds[batch.start : batch.stop + 1], word_indices[batch]
        )


def _find_part_starts(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and starting byte offset of each part.

    Long words are split at positions that no piece can span. Every segmentation has a boundary there, so the word's
    likelihood is the product of its parts' likelihoods. A split is forced at a character boundary only if ``PART_BYTES``
    consecutive bytes contain no such position, for example when a single letter is repeated.
    """
    word_indices, part_numbers = get_segment_positions(
        -(-np.diff(offsets) // PART_BYTES)
    )
    starts = offsets[word_indices] + part_numbers * PART_BYTES
    pending = np.flatnonzero(part_numbers)
    for shift in range(PART_BYTES - 4):
        if not len(pending):
            break
        spanned = vocabulary.may_span(data, starts[pending] - shift)
        starts[pending[~spanned]] -= shift
        pending = pending[spanned]
    for _ in range(3):
        starts[pending] -= (
            data[starts[pending]] & 0xC0 == 0x80
        )  # Step back over UTF-8 continuation bytes.
    return word_indices, starts
