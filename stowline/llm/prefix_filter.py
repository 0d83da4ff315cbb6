"""Prefix filtering with multiple global orderings (Rong et al., 2013), applied to the sets in one join tile.

If two sets meet the similarity threshold, their prefixes share a token under *every* global ordering. Each ordering
is a separate filter, and only candidate pairs that pass all of them are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from stowline.llm.batches import lengths_to_offsets
from stowline.llm.shingles import token_prefix

_TOKENS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class PrefixFilter:
    """Finds pairs with Jaccard similarity >= ``threshold``, using ``orders`` orderings and exact integer arithmetic."""

    threshold: Fraction
    orders: int

    def meeting_keys(self, tokens: np.ndarray) -> np.ndarray:
        """Return blocking keys: prefix tokens combined with the size class of the larger set in a pair.

        Similar sets share at least ``keys_needed`` keys. Extending both prefixes by one token raises the required
        overlap by one (Wang, Li and Feng, 2012). A long text may share a few keys with another by chance, but not
        the roughly one fifth required here.
        """
        size, (numerator, denominator) = len(tokens), self.threshold.as_integer_ratio()
        size_class = size.bit_length()
        extension = self._extension(size)
        keys = [tokens[: self._prefix_length(size) + extension] + np.uint64(size_class)]
        # Matching a larger set requires a larger overlap, so a shorter prefix is sufficient.
        short_prefix = tokens[
            : size
            + 1
            + (-2 * numerator * size) // (numerator + denominator)
            + extension
        ]
        keys += [
            short_prefix + np.uint64(bits + 1)
            for bits in range(
                size_class, (size * denominator // numerator).bit_length()
            )
        ]
        return np.concatenate(keys)

    def keys_needed(self, size: int) -> int:
        """Return the minimum number of ``meeting_keys`` a set of this size shares with its smallest possible match."""
        min_match_size = size + 1 - self._prefix_length(size)
        return 1 + self._extension(min_match_size)

    def candidates(self, sets: list[np.ndarray], sides: np.ndarray) -> np.ndarray:
        """Return an upper-triangular mask of pairs from different join sides that pass the size and prefix filters."""
        sizes = np.array([len(tokens) for tokens in sets])
        size_mask = (
            sizes[:, None] * self.threshold.numerator
            <= sizes * self.threshold.denominator
        )
        candidate_mask = np.triu(size_mask & size_mask.T & (sides[:, None] != sides), 1)
        for order in range(self.orders):
            if candidate_mask.any():
                candidate_mask &= _prefix_overlap_matrix(
                    [
                        token_prefix(tokens, self._prefix_length(len(tokens)), order)
                        for tokens in sets
                    ]
                )
        return candidate_mask

    def links(
        self, sets: list[np.ndarray], sides: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each set with candidates, yield its index, the indices of later matching sets, and their similarities."""
        for set_idx, candidate_mask in enumerate(self.candidates(sets, sides)):
            if candidate_mask.any():
                yield set_idx, *self._verify(
                    sets, set_idx, np.flatnonzero(candidate_mask)
                )

    def connect(
        self, sets: list[np.ndarray], sides: np.ndarray, connected_mask: np.ndarray
    ) -> np.ndarray:
        """Label each set with the lowest index in its connected component.

        ``connected_mask`` marks sets already known to share a component. Connected pairs skip verification, so a
        cluster of near-duplicates costs about one check per member.
        """
        roots = np.where(connected_mask, connected_mask.argmax(), np.arange(len(sets)))
        for set_idx, candidate_mask in enumerate(self.candidates(sets, sides)):
            pending = np.flatnonzero(candidate_mask)
            batch_size = 4
            while len(pending := pending[roots[pending] != roots[set_idx]]):
                matches, _ = self._verify(sets, set_idx, pending[:batch_size])
                if len(matches):
                    merge_mask = np.zeros(len(sets), bool)
                    merge_mask[roots[matches]] = merge_mask[roots[set_idx]] = True
                    roots[merge_mask[roots]] = merge_mask.argmax()
                pending = pending[batch_size:]
                batch_size = 8 * batch_size
        return roots

    def _prefix_length(self, size: int) -> int:
        return (
            size + 1 + (-size * self.threshold.numerator) // self.threshold.denominator
        )

    def _extension(self, size: int) -> int:
        return self._prefix_length(size) // 4

    def _verify(
        self, sets: list[np.ndarray], set_idx: int, candidate_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        probe_set = sets[set_idx]
        candidate_sets = [sets[i] for i in candidate_indices.tolist()]
        sizes = np.array([len(candidate) for candidate in candidate_sets])
        tokens = np.concatenate(candidate_sets)
        in_probe_set = (
            probe_set.take(np.searchsorted(probe_set, tokens), mode="clip") == tokens
        )
        intersection = np.add.reduceat(
            in_probe_set, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        union = len(probe_set) + sizes - intersection
        is_match = (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        return candidate_indices[is_match], (intersection / union)[is_match]


def _prefix_overlap_matrix(prefixes: list[np.ndarray]) -> np.ndarray:
    row_idx = np.repeat(np.arange(len(prefixes)), [len(prefix) for prefix in prefixes])
    _, token_idx, token_counts = np.unique(
        np.concatenate(prefixes), return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    row_idx = row_idx[is_shared[token_idx]]
    col_idx = (np.cumsum(is_shared) - 1)[token_idx[is_shared[token_idx]]]
    overlaps = np.zeros((len(prefixes), len(prefixes)), bool)
    for block_start in range(0, np.count_nonzero(is_shared), _TOKENS_PER_PRODUCT):
        in_block = (col_idx >= block_start) & (
            col_idx < block_start + _TOKENS_PER_PRODUCT
        )
        incidence = np.zeros(
            (len(prefixes), col_idx[in_block].max() - block_start + 1), np.float32
        )
        incidence[row_idx[in_block], col_idx[in_block] - block_start] = 1
        overlaps |= incidence @ incidence.T > 0
    return overlaps
