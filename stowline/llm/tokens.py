"""Batch tokenization that encodes each distinct word only once."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stowline.llm.batches import (
    binary_array,
    byte_lengths,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)

# Approximate per-worker size limit for cached words and their token ids.
MAX_CACHE_BYTES = 48 << 20
_WORDS_PER_TEXT = 64
_TEXTS_PER_CALL = 256
_SPACE = 0x20

# Lookup table of bytes that cannot start a whitespace character in UTF-8.
_IS_NON_SPACE_LEAD_BYTE = np.arange(256) > _SPACE
_IS_NON_SPACE_LEAD_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


class CachingWordEncoder:
    """Tokenizer wrapper that caches token ids per word and produces the same ids as the tokenizer itself.

    No special tokens are added, and special token strings in the input are encoded as ordinary text.

    A byte-level BPE never merges across the space before a word, so a text's ids are the concatenation of its
    words' ids. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(self._tokenizer)
            if _splits_before_spaces(self._tokenizer)
            else None
        )
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Texts must be valid UTF-8."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        data, offsets = flatten_bytes(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[:-2] = (data[:-1] == _SPACE) & _IS_NON_SPACE_LEAD_BYTE[data[1:]]
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, caching new words if they fit. ``words`` must be distinct."""
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        if ids.nbytes + self._words.nbytes + new_words.nbytes <= MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks (cheaper than one at a time), then split the ids by byte offset."""
        data, offsets = flatten_bytes(words)
        starts = offsets[:-1]
        padded = np.append(data, _SPACE)
        can_concat = (
            (data[starts] == _SPACE)
            & _IS_NON_SPACE_LEAD_BYTE[padded[starts + 1]]
            & (byte_lengths(words) > 1)
        )
        can_concat[::_WORDS_PER_TEXT] = False
        ids, _ = self._encode_whole(
            binary_array(data, np.append(starts[~can_concat], len(data)))
        )
        return list_array(
            ids,
            np.diff(
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            ),
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks = [np.empty(0, np.uint32)]
        token_counts = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            strings = (
                texts.slice(start, _TEXTS_PER_CALL).cast(pa.large_string()).to_pylist()
            )
            batch_ids = [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            id_chunks.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            token_counts.extend(map(len, batch_ids))
        return np.concatenate(id_chunks), np.array(token_counts, np.int64)


@lru_cache(maxsize=1)
def get_worker_encoder(definition: str) -> CachingWordEncoder:
    """Return the worker process's shared encoder, so its cache is reused across tasks."""
    return CachingWordEncoder(definition)


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            getattr(tokenizer.model, name, True) for name in unsupported_options
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. A byte-level vocabulary uses one character per byte."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return sizes
