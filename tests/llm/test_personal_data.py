"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import itertools
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from marketmart.llm import queries
from marketmart.llm.personal_data import find_pii, fit_tagger, mask_pii
from marketmart.llm.personal_examples import bootstrap_examples
from marketmart.llm.personal_patterns import PII_TYPES, pattern_spans
from marketmart.llm.personal_tagger import Tagger
from marketmart.llm.skip_chain import Graph, SkipChainModel
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    make_numbered_documents,
    random_strings,
    read_stored_texts,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(card_number):
    return (
        sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4)
            for i, d in enumerate(extract_digits(card_number)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
]


def by_plain_patterns(text):
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in REFERENCE_PATTERNS
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(documents(spark, []))


def added(tagger, text):
    ((_, spans),) = tagger.tag(pa.array([text]))
    return [(kind, text[start:end]) for kind, start, end in spans]


def test_linear_time_patterns_match_reference_regexes():
    parts = [
        *"....@@++ -()_aé٣",
        "1",
        "255",
        "256",
        "007",
        "1.2.3",
        "4111",
        "4111111111111111",
        "a@b.c",
        "555-0100",
    ]
    texts = random_strings(parts, 30_000)
    assert list(map(pattern_spans, texts)) == list(map(by_plain_patterns, texts))
    assert {span.kind for text in texts for span in pattern_spans(text)} == set(
        PII_TYPES
    )


def test_belief_propagation_is_exact_on_trees_and_approximate_on_loopy_graphs():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=(7, 3))
    transitions = -rng.random((3, 3))
    model = SkipChainModel(
        np.arange(1, 7, dtype=np.uint64), weights, transitions, disagreement=1.0
    )
    for first_mention, tolerance in ([0, 1, 2, 0, 4, 5], 1e-9), (
        [0, 1, 2, 0, 4, 2],
        0.01,
    ):
        graph = Graph(
            model.features[:, None],
            np.array([[0, 1, 3, 4], [1, 2, 4, 5]]),
            np.array(first_mention),
        )
        exact = np.zeros((6, 3))
        for labels in map(np.array, itertools.product(range(3), repeat=6)):
            pairwise_score = (
                transitions[tuple(labels[graph.chain])].sum()
                - (labels != labels[first_mention]).sum()
            )
            exact[range(6), labels] += np.exp(
                weights[range(6), labels].sum() + pairwise_score
            )
        marginals = model.marginals(graph, max_rounds=30, tolerance=0)
        np.testing.assert_allclose(
            marginals, exact / exact.sum(axis=1, keepdims=True), atol=tolerance
        )


def test_marginals_are_independent_of_other_texts_in_batch():
    rng = np.random.default_rng(1)
    model = SkipChainModel(
        np.arange(80, dtype=np.uint64),
        rng.normal(size=(81, 3)),
        -3 * (1 - np.eye(3)),
        3.0,
    )

    def compute_marginals(features):
        """Compute marginals for a batch of four-token texts, each with a skip edge from its last token to its first."""
        tokens = np.arange(len(features))
        left = tokens[tokens % 4 < 3]
        return model.marginals(
            Graph(
                features[:, None],
                np.stack([left, left + 1]),
                tokens - 3 * (tokens % 4 == 3),
            )
        )

    unbatched_marginals = np.vstack(
        [
            compute_marginals(text_features)
            for text_features in model.features.reshape(-1, 4)
        ]
    )
    np.testing.assert_allclose(
        compute_marginals(model.features), unbatched_marginals, atol=1e-12
    )


def test_context_cue_labels_other_mentions_only_within_same_text(tagger):
    text_without_cue = "The report was late, and Okafor's reply came from London."
    assert added(tagger, text_without_cue) == []
    text_with_distant_mentions = f"OKAFOR wrote first. {'and so on ' * 50_000} We met Dr. Ada Okafor today.\n{text_without_cue}"
    assert added(tagger, text_with_distant_mentions) == [
        ("name", "OKAFOR"),
        ("name", "Ada Okafor"),
        ("name", "Okafor"),
    ]
    batch_results = tagger.tag(
        pa.array(["Dear Okafor", text_without_cue, "we met Dr.", "London"])
    )
    assert [len(spans) for _, spans in batch_results] == [1, 0, 0, 0]


def test_name_label_propagates_to_lowercase_mentions(tagger):
    assert added(tagger, "We met Dr. Ada Okafor, so ask okafor or (ada okafor).") == [
        ("name", "Ada Okafor"),
        ("name", "okafor"),
        ("name", "ada okafor"),
    ]
    assert [
        len(spans)
        for _, spans in tagger.tag(pa.array(["Dr. Okafor", "ask okafor", "dr.", "ada"]))
    ] == [1, 0, 0, 0]


def test_detects_uncapitalized_name_from_context_cue(tagger):
    assert (
        added(tagger, "dear okafor, we met okafor's team") == [("name", "okafor")] * 2
    )
    assert added(tagger, "Hello, my name is okafor.") == [("name", "okafor")]
    assert added(tagger, "Dear שרה, we met שרה") == [("name", "שרה")] * 2


def test_common_words_near_cues_and_names_are_not_tagged(tagger):
    assert (
        added(tagger, "It was written by hand.")
        == added(tagger, "it was written by the team")
        == []
    )
    assert added(tagger, "Visited twice. Dr. Okafor visited us.") == [
        ("name", "Okafor")
    ]
    assert added(tagger, "We met Dr. To, and went to town.") == [("name", "To")]


@pytest.mark.parametrize(("letters", "name"), [("bdko", "quill"), ("אבגד", "שרה")])
def test_learns_uncapitalized_names_from_manual_labels(spark, letters, name):
    person_names = map("".join, itertools.product(letters, repeat=3))
    rows = [
        (f"ask agent {person_name} about {person_name * 2}", [("name", 10, 13)])
        for person_name in person_names
    ]
    labeled_df = make_df(
        spark,
        "text string, marked array<struct<kind: string, start: int, end: int>>",
        rows,
    )
    assert added(
        fit_tagger(labeled_df, "marked"), f"ask agent {name} about {name[::-1]}"
    ) == [("name", name)]


def test_phone_label_propagates_to_reformatted_number(tagger):
    text = "Order 555-0188 is late, so call 202-555-0134 today. Again: 202.555.0134."
    assert added(tagger, text) == [("phone", "202-555-0134"), ("phone", "202.555.0134")]


def test_detects_held_out_names_and_loses_recall_without_skip_edges(tagger):
    examples = bootstrap_examples([], made_up=300, seed=99)
    true_spans = {
        (i, span)
        for i, (_, spans) in enumerate(examples)
        for span in spans
        if span.kind == "name"
    }

    def predict_name_spans(pii_tagger):
        tagged = pii_tagger.tag(pa.array([text for text, _ in examples]))
        return {
            (i, span)
            for i, (_, spans) in enumerate(tagged)
            for span in spans
            if span.kind == "name"
        }

    predicted_spans = predict_name_spans(tagger)
    assert len(predicted_spans & true_spans) >= 0.95 * max(
        len(predicted_spans), len(true_spans)
    )
    model = tagger.model
    linear_chain_tagger = Tagger(
        SkipChainModel(model.features, model.weights, model.transitions, disagreement=0)
    )
    assert len(predict_name_spans(linear_chain_tagger) & true_spans) < 0.6 * len(
        true_spans
    )


def test_learns_new_context_cues_from_manual_labels(spark):
    person_names = [
        "".join(letters).capitalize()
        for letters in itertools.product("bdk", "aeo", "lmnrs")
    ]
    rows = [
        (f"ask agent {name} about {name}ia", [("name", 10, 13)])
        for name in person_names
    ] + [("agent Nobody", None)]
    labeled_df = make_df(
        spark,
        "text string, marked array<struct<kind: string, start: int, end: int>>",
        rows,
    )
    assert added(fit_tagger(labeled_df, "marked"), "ask agent Quill about Peru") == [
        ("name", "Quill")
    ]


def test_scans_full_text_of_edge_case_rows(spark, tagger):
    rows = [
        *EDGE_CASE_ROWS,
        (9, "é" * 10**6 + " a@b.example"),
        (10, "a" * 10**6 + " @ " + "1" * 10**6 + ".1.1.1"),
    ]
    result_df = find_pii(
        with_conflicting_columns(documents(spark, rows), "personal_data"), tagger
    )
    assert_conflicting_columns_preserved(result_df)
    assert collect_sorted(result_df, "personal_data") == [([],)] * (len(rows) - 1) + [
        ([("email", 10**6 + 1, 10**6 + 12, True)],)
    ]
    assert find_pii(documents(spark, []), tagger).collect() == []


def test_masking_merges_overlapping_spans_and_preserves_texts_without_pii(
    spark, tagger
):
    expected_by_input = {
        "é Dear Zoë, use 192.0.2.1@mail.example or 4111 1111 1111 1111.": "é Dear [NAME], use [EMAIL] or [CARD].",
        "Version 999.1.1.1 of The Book": "Version 999.1.1.1 of The Book",
        "": "",
        None: None,
    }
    assert [
        text
        for _, text in collect_sorted(
            mask_pii(make_numbered_documents(spark, expected_by_input), tagger)
        )
    ] == list(expected_by_input.values())


def test_query_preserves_regex_spans_and_finds_no_pii_in_clean_texts(spark, corpus_dir):
    texts = read_stored_texts(corpus_dir)
    result = collect_sorted(queries.personal_data_spans(spark, corpus_dir))
    assert [row[0] for row in result] == list(texts)
    for doc_id, *counts, digest, spans in result:
        reference_spans = by_plain_patterns(texts[doc_id])
        serialized_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans
        ]
        assert counts == [
            sum(span[0] == kind for span in reference_spans) for kind in PII_TYPES
        ]
        assert digest == sha256(",".join(serialized_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert re.search("[0-9]{2}|@", texts[doc_id]) or not spans
