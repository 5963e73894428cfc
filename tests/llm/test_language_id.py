from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from crosstab_metrics.llm.arrays import utf8_bytes
from crosstab_metrics.llm.language_id import identify_languages, train_language_models
from crosstab_metrics.llm.lattice import PieceVocabulary
from crosstab_metrics.llm.queries import predicted_languages
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents_df,
    read_sample_table,
)

SENTENCES = [
    (
        "en",
        "The weather was wonderful and the children were playing with their neighbours.",
    ),
    (
        "de",
        "Das Wetter war wunderschön und die Kinder spielten mit ihren Nachbarn draußen.",
    ),
    ("ru", "Погода была прекрасная, и дети играли на улице со своими соседями."),
    ("ja", "天気がとても良かったので、子供たちは近所の人たちと外で遊んでいました。"),
    (None, "Not learnt from, since nobody said which language this is."),
    ("en", None),
]


@pytest.fixture(scope="module")
def models(spark):
    return train_language_models(
        make_df(spark, SENTENCES, "lang string, text string").coalesce(2)
    )


def test_lattice_matches_brute_force_segmentation():
    vocabulary = PieceVocabulary(
        [b"ab", b"ba", b"aba", b"aa", b"abab", "é".encode(), b"ab", b""]
    )
    log_probs = np.log(np.random.default_rng(1).uniform(0.01, 0.3, len(vocabulary)))

    def iter_segmentations(word: bytes) -> Iterator[list[int]]:
        if not word:
            yield []
        for piece_id, piece in enumerate(vocabulary.pieces):
            if word.startswith(piece):
                yield from (
                    [piece_id, *rest] for rest in iter_segmentations(word[len(piece) :])
                )

    words = ["ababaab", "a", "béaa", "b", "aaaaaa"]
    likelihoods = []
    expected_counts = Counter()
    for word in words:
        paths = [
            (path, np.exp(log_probs[path].sum()))
            for path in iter_segmentations(word.encode())
        ]
        likelihoods.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            for piece_id in path:
                expected_counts[piece_id] += prob / likelihoods[-1]

    lattice = vocabulary.lattice(utf8_bytes(pa.array(words)))
    assert lattice.log_likelihoods(log_probs) == pytest.approx(np.log(likelihoods))
    actual_counts = np.bincount(
        lattice.piece, lattice.arc_shares(log_probs[lattice.piece])
    )
    assert {
        piece_id: actual_counts[piece_id] for piece_id in np.flatnonzero(actual_counts)
    } == pytest.approx(expected_counts)


def test_handles_unseen_words_and_texts_without_letters(models):
    mostly_english_text = (
        "Das Wetter war wunderschön. " * 300 + "the children were playing " * 3000
    )
    cases = {
        "THEIR CHILDREN'S PLAYTHINGS": "en",
        "die Nachbarskinder": "de",
        "прекрасные соседи": "ru",
        "子供と遊んだ": "ja",
        mostly_english_text: "en",
        "12 + 3 = 15 😀 ́": "und",
        "": "und",
    }
    languages, scores = models.predict(pa.array(list(cases)))
    assert languages.tolist() == list(cases.values())
    assert (
        scores[:-2].min() > 0.9 and scores.max() <= 1 and scores[-2:].tolist() == [0, 0]
    )


def test_accuracy_on_held_out_documents(spark, data_root):
    predictions = predicted_languages(spark, f"{data_root}/sf0.01").toPandas()
    held_out = predictions[predictions.held_out].merge(
        read_sample_table(data_root, "documents")
    )
    assert len(predictions) == 1000 and 200 < len(held_out) < 300
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98


def test_preserves_input_columns_for_edge_case_rows(spark):
    edge_case_df = make_edge_case_documents_df(spark)
    result_df = identify_languages(
        edge_case_df.withColumn("lang_pred", edge_case_df.source),
        train_language_models(edge_case_df),
    )
    assert_rows_equal(result_df.drop("lang_pred", "lang_score"), edge_case_df)
    assert_rows_equal(
        result_df.where("lang_pred = 'und'").select("doc_id"), [(7,), (3,), (5,)]
    )
    assert result_df.where("lang_pred = lang").count() == 3


def test_breaks_language_ties_alphabetically(spark):
    same_text_df = make_df(
        spark, [("b", "same"), ("a", "same")], "lang string, text string"
    )
    languages, scores = train_language_models(same_text_df, iterations=1).predict(
        pa.array(["same"])
    )
    assert (languages[0], scores[0]) == ("a", 0.5)


def test_handles_empty_input_and_empty_training_set(spark, models):
    assert identify_languages(make_documents_df(spark, []), models).collect() == []
    empty_models = train_language_models(make_documents_df(spark, []))
    result_df = identify_languages(make_documents_df(spark, ["words"]), empty_models)
    assert_rows_equal(result_df.select("lang_pred", "lang_score"), [("und", 0)])
