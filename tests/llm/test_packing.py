"""Test token IDs against the reference tokenizer and packing against a naive best-fit decreasing implementation."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stowline.llm import packing, queries
from stowline.llm.tokens import CachingWordEncoder
from tests.llm.support import EDGE_CASE_TEXTS, frame, generate_text, read_table_rows
from tests.support import data_folder

FRAGMENTS = [*"  \n\t\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}'aÉя1!😀", "'s", "<|endoftext|>"]


@cache
def load(file: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_texts(texts: list[str], file: str | None = None) -> list[list[int]]:
    tokenizer = load(file or packing.default_tokenizer())
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def verify_and_collect_bins(packed_rows: list, capacity: int) -> list[list[int]]:
    """Assert that offsets are contiguous and within capacity, and return the chunk lengths in each sequence."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert (
            row["offset"]
            == sum(sequences[row["sequence_id"]])
            <= capacity - row["length"]
        )
        sequences[row["sequence_id"]].append(row["length"])
    return list(sequences.values())


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (bin_load for bin_load in bin_loads if bin_load + length <= capacity),
            default=0,
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_word_encoder_matches_tokenizer(name):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = CachingWordEncoder(Path(tokenizer_path).read_text("utf-8"))

    @settings(max_examples=150, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, counts = encoder.encode(
            pa.array([text.encode() for text in texts], pa.binary())
        )
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == encode_texts(texts, tokenizer_path)

    assert_matches_tokenizer()


def test_pack_matches_best_fit_decreasing_with_bounded_multi_pool_overhead(
    spark, many_slices
):
    rng = random.Random(5)
    lengths = [rng.choice([7, 64, rng.randint(1, 64)]) for _ in range(1500)]
    chunks_df = frame(spark, [(length,) for length in lengths], "length bigint")
    expected = best_fit_decreasing(lengths, 64)
    assert (
        sorted(
            map(sum, verify_and_collect_bins(packing.pack(chunks_df, 64).collect(), 64))
        )
        == expected
    )
    multi_pool_bins = verify_and_collect_bins(
        packing.pack(chunks_df, 64, pieces_per_pool=250).collect(), 64
    )
    assert sorted(
        length for bin_lengths in multi_pool_bins for length in bin_lengths
    ) == sorted(lengths)
    assert len(multi_pool_bins) <= 1.02 * len(expected)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        " a" * 15,
        " a" * 16,
        " a" * 31,
        generate_text(1, 3000),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    chunks_df = packing.tokenize_and_chunk(
        frame(spark, rows), packing.default_tokenizer(), capacity=16, end_id=2
    )
    packed_df = packing.pack(chunks_df, 16)
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    actual = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row["piece"]):
        assert row["length"] == 16 or row["piece"] == 0
        assert row["start"] == len(actual[row["doc_id"]]) or row["doc_id"] is None
        actual[row["doc_id"]] += sequences[row["sequence_id"]][row["offset"] :][
            : row["length"]
        ].tolist()
    expected = defaultdict(list)
    for (doc_id, _), ids in zip(rows, encode_texts([text or "" for _, text in rows])):
        expected[doc_id] += [*ids, 2]
    assert actual == expected


def test_pack_documents_packs_all_chunks_with_low_padding(spark):
    documents = read_table_rows("documents", "sf0.001")
    expected = set()
    for row, ids in zip(documents, encode_texts([row["text"] for row in documents])):
        chunks = np.split(
            np.array([*ids, 2], "<u4"), range(len(ids) % 1024 + 1, len(ids) + 1, 1024)
        )
        for index, (chunk, start) in enumerate(
            zip(chunks, accumulate(map(len, chunks), initial=0))
        ):
            expected.add((row["doc_id"], index, start, len(chunk), zlib.crc32(chunk)))
    packed_rows = queries.pack_documents(spark, data_folder("sf0.001")).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert len(verify_and_collect_bins(packed_rows, 1024)) == len(
        best_fit_decreasing([row["length"] for row in packed_rows], 1024)
    )


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert packing.pack(
        packing.tokenize_and_chunk(frame(spark, []), packing.default_tokenizer(), 8, 2),
        8,
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(
            spark.createDataFrame([(0,), (9,), (None,), (8,)], "length bigint"), 8
        )
