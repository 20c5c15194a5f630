import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketmart.llm import queries
from marketmart.llm.language import fit_language_model, identify_languages
from marketmart.llm.lattice import Vocabulary, expected_counts, log_likelihoods
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    make_numbered_documents,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

PIECE_MODEL_FILE = "piece_bpe_32k.model"
TINY_VOCABULARY = Vocabulary(
    piece.encode() for piece in [" a", "ab", "aba", "ba", " b", "é", "bé", "abab"]
)
WORDS = ["a", "ababab", "Bébé", "xyz", "baba"]


def iter_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(TINY_VOCABULARY.pieces):
        if data.startswith(piece):
            yield from (
                [piece_id, *suffix_ids]
                for suffix_ids in iter_segmentations(data[len(piece) :])
            )


def make_synthetic_text(syllables, seed, words=30):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(words))


SYLLABLES = {
    "north": ["sk", "ö", "ng", "ver"],
    "south": ["la", "ti", "ño", "ver"],
    "east": ["中", "文", "語", "ver"],
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_synthetic_text(syllables, seed), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    rows += [rows[0], ("no label", None), (None, "north"), (" ", "wordless")]
    return fit_language_model(
        with_conflicting_columns(
            make_df(spark, "text string, lang string", rows), "word"
        ),
        PIECE_MODEL_FILE,
    )


def test_forward_algorithm_sums_over_all_segmentations():
    probabilities = (
        np.random.default_rng(1)
        .dirichlet(np.ones(len(TINY_VOCABULARY.pieces)), size=2)
        .T
    )
    expected = [
        sum(
            probabilities[segmentation].prod(axis=0)
            for segmentation in iter_segmentations(f" {word.lower()}".encode())
        )
        for word in WORDS
    ]
    np.testing.assert_allclose(
        log_likelihoods(TINY_VOCABULARY, pa.array(WORDS), np.log(probabilities)),
        np.log(expected),
    )


def test_expected_counts_weight_segmentations_by_probability():
    probabilities = np.random.default_rng(1).dirichlet(
        np.ones(len(TINY_VOCABULARY.pieces))
    )
    expected = np.zeros(len(TINY_VOCABULARY.pieces))
    for occurrences, word in enumerate(WORDS, 1):
        segmentations = list(iter_segmentations(f" {word.lower()}".encode()))
        weights = [probabilities[segmentation].prod() for segmentation in segmentations]
        for segmentation, weight in zip(segmentations, weights, strict=True):
            np.add.at(expected, segmentation, occurrences * weight / sum(weights))
    counts = expected_counts(
        TINY_VOCABULARY,
        pa.array(WORDS),
        np.arange(1, len(WORDS) + 1),
        np.log(probabilities),
    )
    np.testing.assert_allclose(counts, expected)


@pytest.mark.parametrize("probability", [1e-9, 1.0])
def test_long_word_score_does_not_underflow_or_overflow(probability):
    word = "x📦中" * 100_000
    ((score,),) = log_likelihoods(
        TINY_VOCABULARY,
        pa.array([word]),
        np.full((len(TINY_VOCABULARY.pieces), 1), math.log(probability)),
    )
    assert score == pytest.approx(
        (len(word.encode()) + 1) * math.log(probability), abs=1e-3
    )


def test_segmentation_count_is_fibonacci_for_one_and_two_byte_pieces():
    previous_count, segmentation_count = 1, 1
    for _ in range(999):
        previous_count, segmentation_count = (
            segmentation_count,
            previous_count + segmentation_count,
        )
    ((score,),) = log_likelihoods(
        Vocabulary([b"aa"]), pa.array(["a" * 1000]), np.zeros((257, 1))
    )
    assert score == pytest.approx(math.log(segmentation_count), abs=1e-9)


def test_long_word_score_includes_all_segmentations():
    word = "".join(
        random.Random(1).choices(["abab", "ba", "bé", "x"], [20, 5, 1, 1], k=3000)
    )
    log_probs = np.log(
        np.random.default_rng(1).dirichlet(np.ones(len(TINY_VOCABULARY.pieces)))
    )
    data = f" {word}".encode()
    log_prob_by_piece = dict(zip(TINY_VOCABULARY.pieces, log_probs, strict=True))
    forward_scores = [0.0]
    for end in range(1, len(data) + 1):
        path_scores = [
            forward_scores[start] + log_prob_by_piece.get(data[start:end], -np.inf)
            for start in range(max(end - 4, 0), end)
        ]
        forward_scores.append(np.logaddexp.reduce(path_scores))
    assert log_likelihoods(TINY_VOCABULARY, pa.array(["a", word]), log_probs[:, None])[
        1, 0
    ] == pytest.approx(forward_scores[-1], abs=1e-6)


def test_classifies_unseen_texts_using_all_words(spark, model):
    assert model.languages == ["east", "north", "south"]
    short_texts = [
        make_synthetic_text(syllables, seed=100, words=2).upper()
        for syllables in SYLLABLES.values()
    ]
    mixed_language_text = f"{make_synthetic_text(SYLLABLES['north'], 1, 20_000)} {make_synthetic_text(SYLLABLES['south'], 2, 60_000)}"
    predictions = collect_sorted(
        identify_languages(
            make_numbered_documents(spark, [*short_texts, mixed_language_text]), model
        ),
        "doc_id",
        "lang_pred",
    )
    assert [lang for _, lang in predictions] == [*SYLLABLES, "south"]


def test_handles_edge_case_rows_and_texts_without_letters(spark, model):
    result_df = identify_languages(
        with_conflicting_columns(
            documents(spark, [*EDGE_CASE_ROWS, (9, "12 + 3")]), "score"
        ),
        model,
    )
    assert_conflicting_columns_preserved(result_df)
    assert collect_sorted(result_df.filter("lang_pred = 'und'"), "doc_id", "score") == [
        (-4, 0),
        (3, 0),
        (5, 0),
        (9, 0),
    ]
    assert (
        result_df.filter("score BETWEEN 1 / 3 AND 1").count() == len(EDGE_CASE_ROWS) - 3
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = fit_language_model(
        make_df(spark, "text string, lang string", []), PIECE_MODEL_FILE
    )
    assert collect_sorted(
        identify_languages(make_numbered_documents(spark, ["text"]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
    predictions = queries.language_predictions(spark, corpus_dir).collect()
    outcomes = Counter(
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    )
    assert len(predictions) == len(true_labels)
    assert 0.2 * len(true_labels) < outcomes.total() < 0.3 * len(true_labels)
    assert outcomes[True] >= 0.98 * outcomes.total()
