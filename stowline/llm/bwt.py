"""Repeated substring detection in a block of texts using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built breadth-first, by increasing value (Beller, Gog, Ohlebusch and
Schnattinger, 2013). The search stops at the minimum match length, so its cost is independent of repeat length.
"""

from __future__ import annotations

import numpy as np

from stowline.llm.batches import concat_ranges, run_starts


def mark_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions whose ``length``-byte window lies within one text and also occurs elsewhere."""
    num_texts = len(offsets) - 1
    # End each text with a unique sentinel that sorts below all bytes, so no match crosses a text boundary.
    symbols = np.insert(
        data.astype(np.int64) + num_texts, offsets[1:], np.arange(num_texts)
    )
    suffixes = suffix_array(symbols)
    bwt = np.maximum(symbols[suffixes - 1] - num_texts + 1, 0).astype(np.uint16)
    is_match = bounded_lcp_array(bwt, length) == length
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffixes] = is_match[:-1] | is_match[1:]
    return is_repeated[symbols >= num_texts]


def bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP array, capped at ``max_lcp``. Entry ``r`` compares sorted suffixes ``r - 1`` and ``r``.

    ``bwt`` uses 0 for every end-of-text sentinel. Suffixes that share a prefix form an interval of rows.
    Extending each interval of one length backwards, by each symbol that precedes it, gives the intervals of the next
    length; if one of these ends at an unset entry, that entry is set to the shorter length.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    first_column = bwt[symbol_order]
    num_sentinels = np.count_nonzero(bwt == 0)
    starts = np.union1d(np.arange(num_sentinels), run_starts(first_column))
    ends = np.append(starts[1:], size)

    # For each row, compute its LF mapping (backward extension) and the previous and next rows with the same symbol.
    prev_row = np.roll(symbol_order, 1)
    next_row = np.roll(symbol_order, -1)
    prev_row[starts], next_row[ends - 1] = -1, size
    prev_row[:num_sentinels], next_row[:num_sentinels] = size, -1
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    prev_row = prev_row.astype(np.int32)[lf_mapping]
    next_row = next_row.astype(np.int32)[lf_mapping]

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[0] = lcp[ends] = 0
    for length in range(1, max_lcp):
        if not len(starts):
            break
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        first_rows = rows[prev_row[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_row[rows] >= np.repeat(ends, widths)]
        # Intervals for the same prefix length never overlap, so their sorted starts and ends pair up.
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        is_unset = lcp[ends] == max_lcp
        starts, ends = starts[is_unset], ends[is_unset]
        lcp[ends] = length
    return lcp


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique."""
    size = len(symbols)
    position_bits = size.bit_length()
    ranks, prefix_length = symbols.copy(), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (63 - position_bits) // rank_bits
        keys = ranks.copy()
        for offset in range(
            prefix_length, prefix_length * max(ranks_per_key, 2), prefix_length
        ):
            keys <<= rank_bits
            keys[: max(size - offset, 0)] |= ranks[offset:]
        prefix_length *= max(ranks_per_key, 2)
        if ranks_per_key >= 2:
            # Sorting keys with the position packed into the low bits is several times faster than an argsort.
            keys = np.sort(keys << position_bits | np.arange(size))
            order = keys & (1 << position_bits) - 1
            keys = keys >> position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        is_new_key = keys[1:] != keys[:-1]
        if is_new_key.all():
            return order
        ranks[order[0]], ranks[order[1:]] = 0, np.cumsum(is_new_key)
