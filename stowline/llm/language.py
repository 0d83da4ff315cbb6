"""Language identification for code-switched text.

A conditional random field (CRF) is trained on a bounded sample of labelled documents and broadcast. It then labels
every word using the forward-backward algorithm, in a single pass without a shuffle. Each document is assigned the
language with the highest total probability across its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm.batches import (
    split_by_size,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from stowline.llm.crf import TokenizedTexts, WordTagger
from stowline.llm.frames import text_or_empty, unpack_row_struct, row_struct
from stowline.operators.partitioning import ensure_min_parallelism
from stowline.shipping import ship_package

UNDETERMINED = "und"
# Limits the broadcast size, since the model takes 1 MB per language.
MAX_LANGUAGES = 256
# Longer texts are split into multiple CRF chains. Every word is still labelled; each split drops only one transition.
CHAIN_WORDS = 512

_TEXT_BYTES_PER_STEP = 2 << 20
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


def fit_tagger(
    labelled: DataFrame, texts_per_language: int = 800, excerpt_chars: int = 1000
) -> WordTagger:
    """Train a tagger on ``text`` and ``lang``, ignoring rows where either is null.

    Samples about ``texts_per_language`` rows per language, capped at twice that on average. Each row contributes one
    excerpt of at most ``excerpt_chars`` from a hash-derived offset. The sample is independent of input partitioning.
    """
    valid_rows = labelled.select("doc_id", "text", "lang").dropna(
        subset=["text", "lang"]
    )
    language_counts = (
        labelled.where("lang IS NOT NULL")
        .groupBy("lang")
        .count()
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not language_counts:
        return WordTagger.fit([], [])

    sample_rates = F.create_map(
        *(
            F.lit(item)
            for lang, count in language_counts
            for item in (lang, texts_per_language / count)
        )
    )
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "doc_id"), 11) / float(
        2**53
    )
    num_offsets = F.greatest(F.length("text") - excerpt_chars, F.lit(0)) + 1
    excerpt = F.substring(
        "text", (F.pmod(F.xxhash64("text"), num_offsets) + 1).cast("int"), excerpt_chars
    )
    sample = (
        valid_rows.where(uniform < sample_rates[F.col("lang")])
        .select(
            (uniform / sample_rates[F.col("lang")]).alias("draw"),
            F.make_valid_utf8(excerpt).alias("text"),
            "lang",
        )
        .orderBy("draw", "text", "lang")
        .take(2 * texts_per_language * len(language_counts))
    )
    return WordTagger.fit(
        [row["text"] for row in sample], [row["lang"] for row in sample]
    )


def predict_languages(documents: DataFrame, tagger: WordTagger) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` and per-language ``spans``, using only ``text``.

    The score is the predicted language's mean probability across words, with ties broken alphabetically. A span is
    a maximal run of words with the same most likely language, given as character offsets ``start:end``. Texts that
    are null or contain no letters get ``und``, score 0 and no spans, as do all texts if the tagger has no languages.
    """
    spark = documents.sparkSession
    ship_package(spark)
    broadcast_tagger = spark.sparkContext.broadcast(tagger)

    def predict(texts: pa.Array) -> pa.Array:
        batches = split_by_size(
            [pa.record_batch({"text": texts})], "text", _TEXT_BYTES_PER_STEP
        )
        return pa.concat_arrays(
            [
                _predict_batch(broadcast_tagger.value, batch["text"].to_pylist())
                for batch in batches
            ]
        )

    # Marked nondeterministic only to stop Spark from evaluating the model again for a filter on its output.
    prediction = F.arrow_udf(predict, _PREDICTION_SCHEMA).asNondeterministic()(
        F.make_valid_utf8(text_or_empty())
    )
    predictions = (
        ensure_min_parallelism(documents)
        .select(row_struct(), prediction.alias("verdict"))
        .select("row", "verdict.*")
    )
    return unpack_row_struct(predictions, "lang_pred", "score", "spans")


def filter_by_language_score(
    documents: DataFrame, tagger: WordTagger, min_score: float = 0.4
) -> DataFrame:
    """Return documents whose language is identified with a score of at least ``min_score``, with columns unchanged.

    The default threshold keeps texts that are evenly split between two languages.
    """
    predictions = predict_languages(
        documents.select(F.struct("*").alias("document"), "text"), tagger
    )
    return predictions.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("document.*")


def _predict_batch(tagger: WordTagger, texts: list[str]) -> pa.Array:
    words = TokenizedTexts.of(texts if tagger.languages else [""] * len(texts))
    word_counts = np.bincount(words.owner, minlength=len(texts))
    text_labels = np.full(len(texts), len(tagger.languages))
    scores = np.zeros(len(texts))
    word_labels = np.empty(0, np.int64)
    if word_counts.any():
        marginals = tagger.marginals(
            words.distinct, words.which, _chain_lengths(word_counts)
        )
        has_words = word_counts > 0
        prob_sums = np.add.reduceat(
            marginals, lengths_to_offsets(word_counts)[:-1][has_words], dtype=np.float64
        )
        text_labels[has_words], scores[has_words] = prob_sums.argmax(
            axis=1
        ), prob_sums.max(axis=1) / prob_sums.sum(axis=1)
        word_labels = marginals.argmax(axis=1)

    languages = pa.array([*tagger.languages, UNDETERMINED])
    span_starts = run_starts(words.owner, word_labels)
    span_ends = np.append(span_starts, len(word_labels))[1:] - 1
    spans = pa.StructArray.from_arrays(
        [
            words.start[span_starts],
            words.end[span_ends],
            languages.take(word_labels[span_starts]),
        ],
        ["start", "end", "lang"],
    )
    spans_per_text = list_array(
        spans, np.bincount(words.owner[span_starts], minlength=len(texts))
    )
    return pa.StructArray.from_arrays(
        [languages.take(text_labels), scores, spans_per_text],
        ["lang_pred", "score", "spans"],
    )


def _chain_lengths(word_counts: np.ndarray) -> np.ndarray:
    chain_counts = -(-word_counts // CHAIN_WORDS)
    chain_offsets = (
        concat_ranges(np.zeros_like(chain_counts), chain_counts) * CHAIN_WORDS
    )
    return np.minimum(np.repeat(word_counts, chain_counts) - chain_offsets, CHAIN_WORDS)
