"""Jaccard similarity self-join on the word shingles of documents, with no false negatives.

Documents are deduplicated by shingle set, and sets that share too few of their rarest tokens are pruned. Each
remaining set is assigned to the *neighbourhoods* (candidate groups) of those tokens. A token's neighbourhood is keyed
by the first set containing it, so the many tokens shared by near-duplicates map to just one or two neighbourhoods.
Within each, ``prefix_filter`` intersects the filters of several token orderings and verifies the remaining candidates.
Candidate pairs are never shuffled, and only documents with a neighbour have their text sent to a neighbourhood.

A neighbourhood too large for one task is hash-partitioned into blocks, and each task processes a *tile* (a pair of
blocks). When only connected components are needed, each block is first processed with just a pivot, the most
representative member. Members that reach the pivot are already connected, so only the rest need further tiles.
This keeps the runtime linear in the size of a large near-duplicate cluster.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.llm.batches import (
    Batches,
    split_by_size,
    list_array,
    map_batches,
    run_starts,
    rebatch_by_key,
)
from stowline.llm.frames import (
    ceil_div,
    document_key,
    select_documents_by_key,
    prefilter_by_bitmap,
    settle,
    materialize_with_metrics,
    utf8_bytes,
)
from stowline.llm.prefix_filter import PrefixFilter
from stowline.llm.shingles import TEXT_BYTES_PER_STEP, TokenOrders
from stowline.operators.graph import connected_components
from stowline.operators.joins import lookup_join
from stowline.operators.partitioning import (
    get_shuffle_partitions,
    ensure_min_parallelism,
)

# Approximate number of slots per block. A document uses one slot per ``_BYTES_PER_SLOT`` bytes of text, rounded up.
BLOCK_SIZE = 256
_BYTES_PER_SLOT = 8 << 10

_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


class JaccardJoin:
    """Similarity self-join over ``documents``. The constructor scans them twice and computes all neighbourhoods.

    A document's shingle set is its distinct n-grams of ``width`` words, or its whole text if that is shorter. Words
    are split on ASCII whitespace, with ASCII letters lowercased. A null or blank text has an empty set and matches
    nothing. Identical rows get the same result, and null ids sort first. Shingles are compared by 54-bit hashes:
    for two 10,000-word texts, the probability of a collision is below 1e-8.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        orders: int = 3,
        block_size: int = BLOCK_SIZE,
    ):
        if not (0 < threshold <= 1 and width >= 1 and orders >= 1):
            raise ValueError(
                "the threshold must lie in (0, 1], and width and orders must be positive"
            )
        self._documents = documents
        self._block_size = block_size
        self._texts = documents.select(
            F.struct(*document_key()).alias("key"), utf8_bytes().alias("text")
        )
        partitioned_texts = ensure_min_parallelism(self._texts)
        self._tools = {
            "tokens": documents.sparkSession.sparkContext.broadcast(
                TokenOrders.count(partitioned_texts, width)
            ),
            "sieve": PrefixFilter(Fraction(threshold).limit_denominator(10**6), orders),
        }
        schema = f"key {_KEY_TYPE}, n_bytes int, n_shingles bigint, digest binary, needed bigint, tokens array<bigint>"
        profiles = map_batches(
            partitioned_texts, _profile_documents, schema, **self._tools
        )
        self._profiles = settle(
            profiles.withColumn("node", F.monotonically_increasing_id())
        )
        canonical = F.min(
            F.struct("key", "node", "n_shingles", "n_bytes", "needed")
        ).alias("first")
        sets = (
            self._profiles.dropna(subset="digest")
            .groupBy("digest")
            .agg(canonical, F.first("tokens").alias("tokens"))
        )
        self._sets = settle(sets.select("digest", "first.*", "tokens"))
        self._members, metrics = materialize_with_metrics(
            self._neighbourhoods(), count=F.count("*")
        )
        self._member_count = metrics["count"]

    def members(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``set_id`` (the smallest id with the same shingle set)."""
        return self._with_sets().select(
            "key.doc_id", "n_shingles", F.col("set.doc_id").alias("set_id")
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct sets as ``set_id``, ``other_id`` (the larger id) and ``similarity``."""
        tiles = self._tiles_of_two_blocks(
            self._with_texts(self._members).withColumn("joined", F.lit(False))
        )
        matches = map_batches(
            tiles,
            _find_similar_pairs,
            f"a {_KEY_TYPE}, b {_KEY_TYPE}, similarity double",
            **self._tools,
        )
        min_id = F.least("a", "b")["doc_id"]
        max_id = F.greatest("a", "b")["doc_id"]
        return matches.select(
            min_id.alias("set_id"), max_id.alias("other_id"), "similarity"
        ).distinct()

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component)."""
        component_id = F.col("component.doc_id").alias("component_id")
        return self._with_components().select("key.doc_id", "n_shingles", component_id)

    def one_per_component(self) -> DataFrame:
        """Return the lowest-id document in each component, with all columns. Identical rows are returned once."""
        canonical_keys = settle(
            self._with_components().where("key = component").select("key.*")
        )
        return select_documents_by_key(self._documents, canonical_keys)

    def _neighbourhoods(self) -> DataFrame:
        """Return one row per set and ``hood``, with its pivot score (``typical``) and slot count (``places``)."""
        postings = self._sets.select("node", F.explode("tokens").alias("token"))
        shared_tokens = (
            postings.groupBy("token").count().where("count > 1").select("token")
        )
        shared_postings = settle(
            lookup_join(postings, shared_tokens, ["token"], "semi")
        )
        candidates = (
            shared_postings.groupBy("node")
            .count()
            .join(self._sets, "node")
            .where("count >= needed")
            .select("node")
        )
        candidate_postings = settle(
            shared_postings.join(candidates, "node", "left_semi")
        )
        token_stats = candidate_postings.groupBy("token").agg(
            F.min("node").alias("hood"), F.count("*").alias("holders")
        )
        memberships = (
            lookup_join(
                candidate_postings, token_stats.where("holders > 1"), ["token"], "inner"
            )
            .groupBy("hood", "node")
            .count()
        )
        return memberships.join(self._sets, "node").select(
            "hood",
            "node",
            "key",
            (F.col("count") / F.col("n_shingles")).alias("typical"),
            ceil_div(F.col("n_bytes"), _BYTES_PER_SLOT).alias("places"),
        )

    def _with_sets(self) -> DataFrame:
        sets = self._sets.select("digest", F.col("key").alias("set"))
        non_empty = lookup_join(
            self._profiles.where("digest IS NOT NULL"), sets, ["digest"]
        )
        return non_empty.unionByName(
            self._profiles.where("digest IS NULL").withColumn("set", F.col("key"))
        )

    def _with_components(self) -> DataFrame:
        components = connected_components(self._spanning_links()).withColumnRenamed(
            "node", "set"
        )
        return lookup_join(self._with_sets(), components, ["set"]).withColumn(
            "component", F.coalesce("component", "set")
        )

    def _spanning_links(self) -> DataFrame:
        """Return edges ``(a, b)``, at most one per tile row, with the same components as the full similarity graph."""
        neighbourhoods = self._members.groupBy("hood").agg(
            ceil_div(F.sum("places"), self._block_size).alias("blocks"),
            F.max(F.struct("typical", "node"))["node"].alias("pivot"),
        )
        is_pivot = F.col("node") == F.col("pivot")
        block_ids = F.when(
            is_pivot, F.sequence(F.lit(0), F.col("blocks") - 1)
        ).otherwise(F.array(_hash_block("blocks")))
        blocks = self._with_texts(
            lookup_join(self._members, neighbourhoods, ["hood"])
        ).withColumn("block", F.explode(block_ids))
        needs_second_pass = (F.col("blocks") > 1) & ~is_pivot
        tiles = blocks.withColumns(
            {"side": F.col("node"), "joined": is_pivot, "again": needs_second_pass}
        )
        first_pass, metrics = materialize_with_metrics(
            self._connect(_partition_by_tile(tiles, "hood", "block")),
            strays=F.count_if(F.col("again") & ~F.col("joined")),
        )
        edges = first_pass.select("key", "root")
        if metrics["strays"]:
            tiles = self._tiles_of_two_blocks(first_pass.where("again")).withColumn(
                "again", F.lit(False)
            )
            edges = edges.unionByName(self._connect(tiles).select("key", "root"))
        return edges.toDF("a", "b")

    def _tiles_of_two_blocks(self, members: DataFrame) -> DataFrame:
        """Build tiles covering every pair of members in a neighbourhood, unless both are already ``joined``."""
        is_joined = F.col("joined")
        open_blocks = F.col("open_blocks")
        slots = F.col("places")
        block_counts = members.groupBy("hood").agg(
            F.ceil(
                F.sum(F.when(is_joined, 0).otherwise(slots)) / self._block_size
            ).alias("open_blocks"),
            F.ceil(
                F.sum(F.when(is_joined, slots).otherwise(0)) / self._block_size
            ).alias("joined_blocks"),
        )
        block_id = F.when(
            is_joined, open_blocks + _hash_block("joined_blocks")
        ).otherwise(_hash_block("open_blocks"))
        num_paired_blocks = F.when(is_joined, open_blocks).otherwise(
            open_blocks + F.col("joined_blocks")
        )
        replicated = lookup_join(
            members, block_counts.where("open_blocks > 0"), ["hood"], "inner"
        ).select(
            "*",
            block_id.alias("block"),
            F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)).alias("other"),
        )
        side = F.when(F.col("block") == F.col("other"), F.col("node")).otherwise(
            F.col("block")
        )
        block_pair = F.least("block", "other"), F.greatest("block", "other")
        return _partition_by_tile(
            replicated.withColumn("side", side), "hood", *block_pair
        )

    def _with_texts(self, members: DataFrame) -> DataFrame:
        candidate_texts = prefilter_by_bitmap(
            self._texts, self._members, "key", self._member_count
        )
        return members.join(candidate_texts.dropDuplicates(["key"]), "key")

    def _connect(self, tiles: DataFrame) -> DataFrame:
        tile_rows = tiles.select(
            "tile", "side", "hood", "node", "key", "places", "again", "joined", "text"
        )
        passthrough_schema = (
            f"hood bigint, node bigint, key {_KEY_TYPE}, places bigint, again boolean"
        )
        return map_batches(
            tile_rows,
            _find_tile_components,
            f"{passthrough_schema}, root {_KEY_TYPE}, joined boolean, text binary",
            **self._tools,
        )


def _hash_block(block_count_column: str) -> Column:
    return F.pmod(F.xxhash64("node"), block_count_column)


def _partition_by_tile(df: DataFrame, *tile_keys: str | Column) -> DataFrame:
    tiled = df.withColumn("tile", F.xxhash64(*tile_keys))
    return tiled.repartition(get_shuffle_partitions(df), "tile").sortWithinPartitions(
        "tile", "key"
    )


def _profile_documents(
    batches: Batches, tokens: Broadcast, sieve: PrefixFilter
) -> Batches:
    for batch in split_by_size(batches, "text", TEXT_BYTES_PER_STEP):
        sets = tokens.value.sets(batch["text"])
        blocking_keys = [sieve.meeting_keys(shingles) for shingles in sets]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int32()),
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": pa.array(
                    [
                        xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                        for shingles in sets
                    ],
                    pa.binary(),
                ),
                "needed": [sieve.keys_needed(len(shingles)) for shingles in sets],
                "tokens": list_array(
                    np.concatenate(blocking_keys).view(np.int64),
                    [len(keys) for keys in blocking_keys],
                ),
            }
        )


def _tile_slices(batch: pa.RecordBatch) -> list[slice]:
    offsets = [*run_starts(batch["tile"].to_numpy()).tolist(), batch.num_rows]
    return [slice(start, end) for start, end in zip(offsets, offsets[1:])]


def _find_tile_components(
    batches: Batches, tokens: Broadcast, sieve: PrefixFilter
) -> Batches:
    """Add each row's component ``root`` within its tile and update ``joined``. Keep text only if ``again`` is set."""
    for batch in rebatch_by_key(batches, "tile", "text", TEXT_BYTES_PER_STEP):
        sets = tokens.value.sets(batch["text"])
        sides, is_joined, needs_second_pass = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("side", "joined", "again")
        )
        roots = np.concatenate(
            [
                tile.start + sieve.connect(sets[tile], sides[tile], is_joined[tile])
                for tile in _tile_slices(batch)
            ]
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name]
                    for name in ("hood", "node", "key", "places", "again")
                },
                "root": batch["key"].take(roots),
                "joined": np.isin(roots, roots[is_joined]),
                "text": batch["text"].take(
                    pa.array(np.arange(batch.num_rows), mask=~needs_second_pass)
                ),
            }
        )


def _find_similar_pairs(
    batches: Batches, tokens: Broadcast, sieve: PrefixFilter
) -> Batches:
    for batch in rebatch_by_key(batches, "tile", "text", TEXT_BYTES_PER_STEP):
        sets, sides = tokens.value.sets(batch["text"]), batch["side"].to_numpy()
        edges = [
            (
                np.full(len(matches), tile.start + row),
                tile.start + matches,
                similarities,
            )
            for tile in _tile_slices(batch)
            for row, matches, similarities in sieve.links(sets[tile], sides[tile])
        ]
        if edges:
            a, b, similarity = map(np.concatenate, zip(*edges))
            yield pa.record_batch(
                {
                    "a": batch["key"].take(a),
                    "b": batch["key"].take(b),
                    "similarity": similarity,
                }
            )
