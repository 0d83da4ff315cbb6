"""Test the conditional random field against brute force, and language identification on held-out documents."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from stowline.llm import language, queries
from stowline.llm.crf import TokenizedTexts, WordTagger, forward_backward
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    frame,
    read_table_rows,
)
from tests.support import data_folder


@pytest.fixture(scope="module")
def corpus() -> list[dict]:
    return read_table_rows("documents")


@pytest.fixture(scope="module")
def tagger(corpus) -> WordTagger:
    return WordTagger.fit(
        [row["text"][:600] for row in corpus[:500]],
        [row["lang"] for row in corpus[:500]],
    )


def test_forward_backward_matches_sum_over_all_label_sequences():
    rng = np.random.default_rng(1)
    chain_lengths = np.array([3, 1, 5, 2])
    potentials = rng.random((6, 3))
    transitions = rng.normal(size=(3, 3))
    word_ids = rng.integers(6, size=chain_lengths.sum())
    marginals = np.zeros((len(word_ids), 3))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(len(word_ids)), np.cumsum(chain_lengths)[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))))
        weights = potentials[word_ids[positions], paths].prod(1) * np.exp(
            transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(potentials, word_ids, transitions, chain_lengths)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_tokenizes_runs_of_letters_and_combining_marks():
    texts = ["Ab, ćd 12 ́", "", "😀AB"]
    tokens = TokenizedTexts.of(texts)
    assert [
        texts[text_index][start:end]
        for text_index, start, end in zip(tokens.owner, tokens.start, tokens.end)
    ] == ["Ab", "ćd", "AB"]
    assert tokens.which[0] == tokens.which[2]


def test_learned_transitions_favour_same_language(tagger):
    assert tagger.languages == ("de", "en", "es", "fr")
    assert (tagger.transitions.argmax(axis=1) == np.arange(4)).all()


def test_identifies_language_of_held_out_documents(spark, corpus):
    labels = {row["doc_id"]: row["lang"] for row in corpus}
    predictions = queries.identify_languages(spark, data_folder("sf0.01")).collect()
    held_out_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(corpus) and 200 < len(held_out_correct) < 300
    assert np.mean(held_out_correct) >= 0.97
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_detects_language_switch_after_long_prefix(spark, corpus, tagger):
    held_out_texts = {
        row["lang"]: row["text"]
        for row in corpus[500:]
        if 1000 < len(row["text"]) < 2000
    }
    prefix = held_out_texts["en"] * 20
    (row,) = language.predict_languages(
        frame(spark, [(1, prefix + " " + held_out_texts["de"] * 60)]), tagger
    ).collect()
    assert row["lang_pred"] == "de" and 0.5 < row["score"] < 0.95
    assert any(
        span["lang"] == "de" and abs(span["start"] - len(prefix)) < 30
        for span in row["spans"]
    )


def test_prediction_and_filtering_handle_edge_case_rows(spark, tagger):
    documents = frame(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "the and of"), (None, "the and of")]
    )
    predictions = language.predict_languages(documents, tagger).collect()
    for row in predictions:
        has_letter = any(character.isalpha() for character in row["text"] or "")
        assert (
            (row["lang_pred"] != "und")
            == has_letter
            == bool(row["spans"])
            == (row["score"] > 0)
        )
    filtered = language.filter_by_language_score(documents, tagger, min_score=0)
    assert (
        len(predictions) == len(EDGE_CASE_TEXTS) + 2
        and filtered.count() == len(predictions) - 4
    )
    assert filtered.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]


@pytest.mark.parametrize(
    "rows", [[], [(1, "words", None), (2, None, "en"), (3, "123", "fr")]]
)
def test_predicts_undetermined_without_usable_training_data(spark, rows):
    documents = frame(spark, rows, "doc_id bigint, text string, lang string")
    predictions = language.predict_languages(documents, language.fit_tagger(documents))
    assert [row["lang_pred"] for row in predictions.collect()] == ["und"] * len(rows)
