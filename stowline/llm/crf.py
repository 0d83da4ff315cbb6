"""A linear-chain conditional random field (CRF) for word-level language identification."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from stowline.llm.batches import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

_FEATURE_BITS = 18
_MAX_AFFIX_LENGTH = 4
_LEXICON_MIN_TEXTS = 3
_STEPS_PER_LANGUAGE = 30
_RUNS_PER_STEP = 512
_MEAN_RUN_WORDS = 12
_RUNS_PER_CHAIN = 4
_LEARNING_RATE = 0.1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split into lowercase words: runs of letters and combining marks that contain at least one letter."""

    distinct: pa.Array
    which: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> TokenizedTexts:
        """Tokenize texts. Word ``i`` is ``distinct[which[i]]`` (UTF-32), at ``texts[owner[i]][start[i]:end[i]]``."""
        lower_case, is_letter = _character_tables()
        code_points = np.frombuffer(
            (" " + " ".join(texts) + " ").encode("utf-32-le"), np.uint32
        )
        lowered = lower_case[code_points]
        in_word = lowered != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        start, end = boundaries[::2], boundaries[1::2]
        encoded = binary_array(
            lowered[in_word], 4 * lengths_to_offsets(end - start)
        ).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        vocab_code_points, offsets = _code_points(encoded.dictionary)
        is_word = (
            np.diff(lengths_to_offsets(is_letter[vocab_code_points])[offsets]) > 0
        )[word_ids]
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        text_ids = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(start[is_word], text_starts))
        )
        origin = text_starts[text_ids]
        return cls(
            encoded.dictionary,
            word_ids[is_word],
            text_ids,
            start[is_word] - origin,
            end[is_word] - origin,
        )


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of words that are common in at least one language, each with a code for its set of languages."""

    hashes: np.ndarray
    codes: np.ndarray

    @classmethod
    def learn(cls, words: TokenizedTexts, text_labels: np.ndarray) -> Lexicon:
        vocab_size = len(words.distinct)
        text_ids, word_ids = np.divmod(
            np.unique(words.owner * vocab_size + words.which), vocab_size
        )
        label_word_keys, doc_freqs = np.unique(
            text_labels[text_ids] * vocab_size + word_ids, return_counts=True
        )
        labels, word_ids = np.divmod(
            label_word_keys[doc_freqs >= _LEXICON_MIN_TEXTS], vocab_size
        )
        codes = np.zeros(vocab_size, np.uint64)
        np.add.at(codes, word_ids, mix64(labels.astype(np.uint64) + np.uint64(1)))
        common_ids = np.flatnonzero(codes)
        hashes = _word_hashes(*_code_points(words.distinct))[common_ids]
        order = np.argsort(hashes)
        # Append a max-value sentinel so that searchsorted always returns an in-bounds index.
        return cls(
            np.append(hashes[order], ~np.uint64(0)),
            np.append(codes[common_ids][order], np.uint64(0)),
        )

    def features(self, hashes: np.ndarray) -> list[np.ndarray]:
        """Return each word's language-set code and hash; both are 0 for words not in the lexicon."""
        indices = np.searchsorted(self.hashes, hashes)
        in_lexicon = self.hashes[indices] == hashes
        return [self.codes[indices] * in_lexicon, hashes * in_lexicon]


@dataclass(frozen=True)
class WordTagger:
    """A CRF tagger with one row of hashed feature ``weights`` per language and a ``transitions`` matrix."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], labels: list[str], seed: int = 0) -> WordTagger:
        """Maximize conditional likelihood with AdaGrad on code-switched sequences sampled from monolingual texts."""
        words = TokenizedTexts.of(texts)
        languages = tuple(
            sorted({labels[text_id] for text_id in np.unique(words.owner)})
        )
        lang_ids = {language: index for index, language in enumerate(languages)}
        text_labels = np.array([lang_ids.get(label, 0) for label in labels], np.int64)
        num_langs = len(languages)
        parameters = np.zeros((num_langs, 1 << _FEATURE_BITS), np.float32), np.zeros(
            (num_langs, num_langs), np.float32
        )
        tagger = cls(languages, Lexicon.learn(words, text_labels), *parameters)

        squared_grad_sums = [np.ones_like(param) for param in parameters]
        rng = np.random.default_rng(seed)
        for _ in range(_STEPS_PER_LANGUAGE * num_langs):
            run_lens = rng.geometric(1 / _MEAN_RUN_WORDS, _RUNS_PER_STEP)
            sample = concat_ranges(
                rng.integers(len(words.which), size=len(run_lens)), run_lens
            ) % len(words.which)
            used_ids, word_ids = np.unique(words.which[sample], return_inverse=True)
            lengths = run_lens.reshape(-1, _RUNS_PER_CHAIN).sum(axis=1)
            grads = tagger.gradients(
                words.distinct.take(used_ids),
                word_ids,
                text_labels[words.owner[sample]],
                lengths,
            )
            for param, grad, squared_grad_sum in zip(
                parameters, grads, squared_grad_sums
            ):
                squared_grad_sum += grad * grad
                param += _LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
        return tagger

    def marginals(
        self, vocab: pa.Array, word_ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each word's language probabilities given its full sequence. ``lengths`` holds the sequence lengths."""
        potentials = self._potentials(*self._features(vocab), len(vocab))
        return forward_backward(potentials, word_ids, self.transitions, lengths)[0]

    def gradients(
        self,
        vocab: pa.Array,
        word_ids: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients (observed minus expected counts) for features and transitions."""
        features, vocab_ids = self._features(vocab)
        potentials = self._potentials(features, vocab_ids, len(vocab))
        marginals, expected_counts = forward_backward(
            potentials, word_ids, self.transitions, lengths
        )
        observed = np.eye(len(self.languages), dtype=np.float32)[labels]
        word_grads = (
            np.bincount(word_ids, residual, len(vocab))
            for residual in (observed - marginals).T
        )
        feature_grads = [
            np.bincount(features, grad[vocab_ids], 1 << _FEATURE_BITS)
            for grad in word_grads
        ]
        next_pos = np.delete(np.arange(len(labels)), lengths_to_offsets(lengths)[:-1])
        return (
            np.array(feature_grads, np.float32),
            observed[next_pos - 1].T @ observed[next_pos] - expected_counts,
        )

    def _potentials(
        self, features: np.ndarray, vocab_ids: np.ndarray, size: int
    ) -> np.ndarray:
        scores = np.array(
            [
                np.bincount(vocab_ids, weights[features], size)
                for weights in self.weights
            ],
            np.float32,
        )
        return np.ascontiguousarray(
            np.exp(np.maximum(scores - scores.max(axis=0), -30)).T
        )

    def _features(self, vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return hashed features (character 1- to 3-grams, affixes, lexicon entries) and each one's ``vocab`` index."""
        code_points, offsets = _code_points(vocab)
        indices = np.arange(len(vocab))
        padded = np.insert(code_points, offsets, 0).astype(np.uint64)
        left_pad = offsets[:-1] + indices
        right_pad = offsets[1:] + indices + 1

        bigrams = padded[:-1] * _HASH_MULTIPLIER + padded[1:]
        trigrams = bigrams * _HASH_MULTIPLIER + np.roll(padded, -2)[:-1]
        trigrams[right_pad - 1] = 0
        ngrams = [padded[:-1], bigrams, trigrams]

        per_word = self.lexicon.features(_word_hashes(code_points, offsets))
        prefix = suffix = np.zeros(len(vocab), np.uint64)
        for length in range(1, _MAX_AFFIX_LENGTH + 1):
            prefix = (
                prefix * _HASH_MULTIPLIER
                + padded[np.minimum(left_pad + length, right_pad)]
            )
            suffix = (
                suffix * _HASH_MULTIPLIER
                + padded[np.maximum(right_pad - length, left_pad)]
            )
            per_word += [prefix, suffix]

        salts = mix64(np.arange(1, len(ngrams) + len(per_word) + 1, dtype=np.uint64))
        keys = np.concatenate(
            [values + salt for values, salt in zip(ngrams + per_word, salts)]
        )
        vocab_ids = np.concatenate(
            [np.repeat(indices, right_pad - left_pad)] * len(ngrams)
            + [indices] * len(per_word)
        )
        return (keys * _HASH_MULTIPLIER >> np.uint64(64 - _FEATURE_BITS)).view(
            np.int64
        ), vocab_ids


def forward_backward(
    potentials: np.ndarray,
    word_ids: np.ndarray,
    transitions: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word marginals and expected transition counts over consecutive sequences of the given lengths.

    Word ``i`` uses the potentials in row ``word_ids[i]``. All sequences are processed together, longest first, so
    each time step is one matrix product over the sequences that are still active.
    """
    batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    order = starts[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)] + np.repeat(
        np.arange(len(batch_sizes)), batch_sizes
    )
    offsets = lengths_to_offsets(batch_sizes).tolist()
    steps = [
        (slice(a, a + c - b), slice(b, c))
        for a, b, c in zip(offsets, offsets[1:], offsets[2:])
    ]

    exp_transitions = np.exp(transitions)
    ones = np.ones_like(transitions)
    emissions = potentials.take(word_ids[order], axis=0)
    forward = emissions / (emissions @ ones)
    for prev, curr in steps:
        predicted = forward[prev] @ exp_transitions
        emissions[curr] /= (predicted * emissions[curr]) @ ones
        forward[curr] = predicted * emissions[curr]
    backward = np.ones_like(forward)
    expected = np.zeros_like(exp_transitions)
    for prev, curr in reversed(steps):
        weighted_backward = emissions[curr] * backward[curr]
        backward[prev] = weighted_backward @ exp_transitions.T
        expected += forward[prev].T @ weighted_backward

    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return (forward * backward).take(inverse_order, axis=0), expected * exp_transitions


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(words)
    return data.view(np.uint32), offsets // 4


def _word_hashes(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    positions = concat_ranges(
        np.zeros(len(offsets) - 1, np.int64), np.diff(offsets)
    ).astype(np.uint64)
    return np.add.reduceat(
        mix64(positions << np.uint64(32) | code_points), offsets[:-1]
    )


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables indexed by code point: lowercase form (0 unless a letter or mark) and a letter flag."""
    lower_case = np.zeros(sys.maxunicode + 1, np.uint32)
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    for character in filter(str.isprintable, map(chr, range(sys.maxunicode + 1))):
        if unicodedata.category(character)[0] in "LM":
            lower_case[ord(character)] = ord(character.lower()[0])
            is_letter[ord(character)] = character.isalpha()
    return lower_case, is_letter
