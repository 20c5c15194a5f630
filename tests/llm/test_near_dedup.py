import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from marketmart.llm import near_dedup, queries
from marketmart.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from marketmart.llm.weighted_minhash import compute_signature, weighted_jaccard
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    make_numbered_documents,
    random_words,
    read_stored_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted, settings


def cluster_by_brute_force(texts, config):
    """Compare all pairs of distinct texts and return each document ID with the largest ID in its cluster."""
    shingle_counts = {}
    for text in set(texts.values()):
        words, shingle_size = text.lower().split(), config.shingle_words
        shingle_counts[text] = Counter(
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        )
    doc_freqs = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: (1 + math.log(len(shingle_counts) / doc_freq)) ** config.idf_power
        for shingle, doc_freq in doc_freqs.items()
    }
    total_weights = {
        text: sum(tf * idf[shingle] for shingle, tf in counts.items())
        for text, counts in shingle_counts.items()
    }
    shared_shingles = {
        text: {shingle for shingle in counts if doc_freqs[shingle] > 1}
        for text, counts in shingle_counts.items()
    }

    clusters = {text: {text} for text in shingle_counts}
    for a, b in itertools.combinations(shingle_counts, 2):
        intersection = sum(
            min(shingle_counts[a][shingle], shingle_counts[b][shingle]) * idf[shingle]
            for shingle in shared_shingles[a] & shared_shingles[b]
        )
        if intersection >= config.threshold * (
            total_weights[a] + total_weights[b] - intersection
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    max_id_by_text = {text: doc_id for doc_id, text in sorted(texts.items())}
    return [
        (doc_id, max(max_id_by_text[member] for member in clusters[text]))
        for doc_id, text in sorted(texts.items())
    ]


def make_near_duplicate_texts():
    """Generate texts by mutating earlier ones, so similarities straddle the threshold and matches chain transitively."""
    rng, texts = random.Random(1), []
    for group_id, group_size in enumerate([120, 30, 5, 2, 2, 1]):
        variants = [
            random_words(group_id, 100)
            + random_words(group_id, 20)
            + random_words(99, 15)
        ]
        for _ in range(group_size - 1):
            words = list(rng.choice([variants[0], rng.choice(variants)]))
            for _ in range(rng.randint(0, 4)):
                position = rng.randrange(len(words))
                words[position : position + rng.choice([1, 1, 6])] = [
                    rng.choice(["the", "of", f"w{rng.random()}"])
                ]
            variants.append(words)
        texts += map(" ".join, variants)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("size", [3, 200, 20_000])
def test_minhash_match_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    errors = []
    for _ in range(12):
        elements = rng.integers(0, 2**63, size + 1).astype(np.uint64)
        weights = rng.lognormal(size=size + 1).astype(np.float32)
        left = elements[1:], weights[1:]
        right = elements[:-1], weights[:-1] * rng.choice(
            np.array([0.5, 1, 1, 1.5], np.float32), size
        )
        errors.append(
            np.mean(compute_signature(*left, 256) == compute_signature(*right, 256))
            - weighted_jaccard(left, right)
        )
    assert abs(np.mean(errors)) < 0.025
    assert np.abs(errors).max() < 0.11


@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_minhash_is_accurate_with_highly_skewed_weights(similarity):
    size = 500_000
    rng = np.random.default_rng(int(100 * similarity))
    shared_elements = rng.integers(2, 2**63, size).astype(np.uint64)
    weights = np.append(np.ones(size), size * (1 / similarity - 1) / 2).astype(
        np.float32
    )
    left, right = (
        (np.append(shared_elements, np.uint64(unique_element)), weights)
        for unique_element in range(2)
    )
    assert weighted_jaccard(left, right) == pytest.approx(similarity)
    assert np.mean(
        compute_signature(*left, 120) == compute_signature(*right, 120)
    ) == pytest.approx(similarity, abs=0.1)


def test_clusters_long_texts_just_above_similarity_threshold(spark):
    """Each pair shares a 500,000-word prefix and has distinct suffixes, giving similarities of 0.805 and 0.85."""
    rng = np.random.default_rng(1)
    vocabulary = np.array(random_words(1, 5_000), object)
    texts = []
    for suffix_length in 51_000, 37_000:
        prefix = " ".join(rng.choice(vocabulary, 500_000))
        texts += [
            " ".join([prefix, *rng.choice(vocabulary, suffix_length)]) for _ in range(2)
        ]
    assert collect_sorted(
        group_near_duplicates(make_numbered_documents(spark, texts)),
        "doc_id",
        "class_id",
    ) == [(n, n | 1) for n in range(4)]


@pytest.mark.parametrize(
    "likeness",
    [
        SimilarityConfig(),
        SimilarityConfig(threshold=0.7, bands=60, idf_power=1, tile_elements=2000),
    ],
)
def test_clusters_match_brute_force(spark, as_if_large, likeness):
    texts = make_near_duplicate_texts()
    expected = cluster_by_brute_force(dict(enumerate(texts)), likeness)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        assert (
            collect_sorted(
                group_near_duplicates(make_numbered_documents(spark, texts), likeness),
                "doc_id",
                "class_id",
            )
            == expected
        )
    assert 10 < len({cluster_id for _, cluster_id in expected}) < len(set(texts)) - 40


def test_dominant_duplicate_group_forms_single_cluster(spark):
    base_words = random_words(1, 200)
    near_duplicates = [
        " ".join([*base_words[: n % 200], f"w{n}", *base_words[n % 200 + 1 :]])
        for n in range(600)
    ] + [" ".join(base_words)]
    unrelated_texts = [" ".join(random_words(seed, 50)) for seed in range(2, 100)]
    deduped_df = drop_near_duplicates(
        make_numbered_documents(spark, near_duplicates + unrelated_texts)
    )
    assert collect_sorted(deduped_df) == list(
        enumerate([near_duplicates[-1], *unrelated_texts], len(near_duplicates) - 1)
    )


def test_templated_pages_are_pruned_before_pairwise_comparison(spark, monkeypatch):
    """The pages share LSH buckets and over 80% of their weight, but no pair reaches the similarity threshold."""
    texts = [
        " ".join(random_words(0, 100) + random_words(page, 7)) for page in range(1, 500)
    ]
    original_with_grids = near_dedup._with_grids
    candidate_counts = []

    def spy_with_grids(candidates_df, tile_elements):
        candidate_counts.append(candidates_df.count())
        return original_with_grids(candidates_df, tile_elements)

    monkeypatch.setattr(near_dedup, "_with_grids", spy_with_grids)
    assert group_near_duplicates(make_numbered_documents(spark, texts)).filter(
        "kept"
    ).count() == len(texts)
    assert candidate_counts == [0]


def test_assigns_cluster_to_every_edge_case_row(spark):
    words = random_words(1, 200_000)
    rows = [
        *EDGE_CASE_ROWS[:-1],
        (20, " ".join(words)),
        (21, "\n".join(words[1000:]).upper()),
        (22, " ".join(words[:100_000])),
    ]
    result_df = group_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "class_id", "last")
    )
    assert_conflicting_columns_preserved(result_df)
    assert collect_sorted(result_df, "doc_id", "class_id", "class_size", "kept") == [
        (None, None, 1, True),
        (-4, 5, 3, False),
        (3, 5, 3, False),
        (5, 5, 3, True),
        (6, 6, 1, True),
        (6, 6, 1, True),
        (7, 7, 1, True),
        (8, 8, 2, False),
        (8, 8, 2, True),
        (20, 21, 2, False),
        (21, 21, 2, True),
        (22, 22, 1, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, corpus_dir):
    expected = cluster_by_brute_force(read_stored_texts(corpus_dir), SimilarityConfig())
    assert (
        collect_sorted(queries.near_copies(spark, corpus_dir), "doc_id", "class_id")
        == expected
    )
