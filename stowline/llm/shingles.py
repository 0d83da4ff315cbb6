"""Word shingling and the global token orderings used for prefix filtering.

Any ordering that is consistent across documents gives a correct join. Sorting rare shingles first reduces false
positives from chance prefix matches. Frequencies are estimated from two fixed-size count tables over the whole
corpus: one for words, and one for shingles, which identifies passages shared by many documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from stowline.llm.batches import (
    Batches,
    binary_array,
    split_by_size,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

TEXT_BYTES_PER_STEP = 2 << 20

_HASH_BUCKETS = 1 << 19
_TABLE_SLICES = 32
# Token layout, from high to low: 4 bits of shingle frequency level, 6 bits of word frequency score, 54 bits of hash.
_CROWD_SHIFT = np.uint64(60)
_WORDS_SHIFT = np.uint64(54)


@dataclass(frozen=True)
class Shingles:
    """Shingle hashes for a batch of texts, including duplicates. Text ``i`` has ``hashes[offsets[i]:offsets[i + 1]]``."""

    words: np.ndarray
    first_words: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Build shingles of ``width`` words, after ASCII lowercasing and splitting on ASCII whitespace.

        A text with fewer than ``width`` words yields one padded shingle, or none if it has no words.
        """
        # Arrow's string functions misread arrays whose first value is not at the start of the buffer, such as slices.
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(binary_array(*flatten_bytes(texts)).view(pa.string()))
        )
        flat_words = word_lists.flatten().view(pa.binary())
        encoded = flat_words.dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        is_nonempty = pc.binary_length(flat_words).to_numpy() > 0
        word_hashes = vocab_hashes[encoded.indices.to_numpy()[is_nonempty]]
        word_counts = np.diff(
            lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
        )

        padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
        word_hashes = np.insert(
            word_hashes, np.repeat(np.cumsum(word_counts), padding), 0
        )
        shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
        shingle_starts = concat_ranges(
            lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
        )
        hashes = word_hashes
        for shift in range(1, width):
            hashes = mix64(hashes[:-1]) + word_hashes[shift:]
        return cls(
            word_hashes,
            shingle_starts,
            hashes[shingle_starts],
            lengths_to_offsets(shingle_counts),
        )


@dataclass(frozen=True)
class TokenOrders:
    """Maps shingles to 64-bit tokens. Ordering 0 sorts by token value, rarest first; the others are independent of it."""

    width: int
    word_commonness: np.ndarray
    shingle_crowding: np.ndarray

    @classmethod
    def count(cls, texts: DataFrame, width: int) -> TokenOrders:
        """Build frequency tables (1 MB in total) from the binary ``text`` column. Counts are summed on the executors."""
        schema = "slice int, counts binary"
        partial_counts = map_batches(
            texts.select("text"), _count_buckets, schema, width=width
        )
        totals = np.zeros((_TABLE_SLICES, 2 * _HASH_BUCKETS // _TABLE_SLICES), np.int64)
        for row in map_batches(
            partial_counts.repartition("slice"), _sum_slices, schema
        ).collect():
            totals[row["slice"]] = np.frombuffer(row["counts"], np.int64)
        word_counts, shingle_counts = totals.reshape(2, _HASH_BUCKETS)
        word_scores = np.minimum(3 * np.log2(1 + word_counts - word_counts.min()), 63)
        # Level k starts at the top 2 ** -(k + 1) of buckets by count, regardless of corpus size.
        shingle_levels = np.searchsorted(
            np.quantile(shingle_counts, 1 - 0.5 ** np.arange(2, 17)), shingle_counts
        )
        return cls(width, word_scores.astype(np.uint8), shingle_levels.astype(np.uint8))

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct tokens, sorted by ordering 0."""
        shingles = Shingles.of(texts, self.width)
        cumulative_scores = lengths_to_offsets(
            self.word_commonness[_bucket_index(shingles.words)]
        )
        mean_scores = (
            cumulative_scores[shingles.first_words + self.width]
            - cumulative_scores[shingles.first_words]
        ) // self.width
        tokens = (
            self.shingle_crowding[_bucket_index(shingles.hashes)].astype(np.uint64)
            << _CROWD_SHIFT
            | mean_scores.astype(np.uint64) << _WORDS_SHIFT
            | shingles.hashes >> (np.uint64(64) - _WORDS_SHIFT)
        )
        for text_tokens in _split_at_offsets(tokens, shingles.offsets):
            text_tokens.sort()
        is_first = np.ones(len(tokens) + 1, bool)
        is_first[1:-1] = tokens[1:] != tokens[:-1]
        is_first[shingles.offsets] = True
        return _split_at_offsets(
            tokens[is_first[:-1]], lengths_to_offsets(is_first)[shingles.offsets]
        )


def token_prefix(tokens: np.ndarray, length: int, order: int) -> np.ndarray:
    """Return a set's first ``length`` tokens under the given ordering. Frequent shingles sort last in every ordering."""
    if order == 0:
        return tokens[:length]
    ranks = tokens >> _CROWD_SHIFT << _CROWD_SHIFT | mix64(
        tokens + np.uint64(order)
    ) >> np.uint64(4)
    return tokens[ranks <= np.partition(ranks, length - 1)[length - 1]]


def _split_at_offsets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    boundaries = offsets.tolist()
    return [values[start:end] for start, end in zip(boundaries, boundaries[1:])]


def _bucket_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & _HASH_BUCKETS - 1


def _count_buckets(batches: Batches, width: int) -> Batches:
    counts = np.zeros((2, _HASH_BUCKETS), np.int64)
    for batch in split_by_size(batches, "text", TEXT_BYTES_PER_STEP):
        shingles = Shingles.of(batch["text"], width)
        for table, hashes in zip(counts, (shingles.words, shingles.hashes)):
            table += np.bincount(_bucket_index(hashes), minlength=_HASH_BUCKETS)
    if counts.any():
        yield _slices_to_batch(dict(enumerate(counts.reshape(_TABLE_SLICES, -1))))


def _sum_slices(batches: Batches) -> Batches:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for slice_id, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
            totals[slice_id] = totals.get(slice_id, 0) + np.frombuffer(
                counts.as_buffer(), np.int64
            )
    if totals:
        yield _slices_to_batch(totals)


def _slices_to_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "slice": pa.array(list(slices), pa.int32()),
            "counts": [counts.tobytes() for counts in slices.values()],
        }
    )
