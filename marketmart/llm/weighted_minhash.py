"""Improved consistent weighted sampling (Ioffe, 2010), and the weighted Jaccard similarity that it estimates."""

import numpy as np

from marketmart.llm.arrays import mix64

# Sized so that a batch's random variates fit in the CPU cache. Does not affect results.
ELEMENT_BATCH_SIZE = 64


def weighted_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return sum(min weights) / sum(max weights) for two sparse vectors, each given as (distinct elements, weights)."""
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    intersection = np.minimum(left[1][left_indices], right[1][right_indices]).sum(
        dtype=np.float64
    )
    return intersection / (
        left[1].sum(dtype=np.float64) + right[1].sum(dtype=np.float64) - intersection
    )


def compute_signature(
    elements: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute the weighted MinHash signature of a set with positive weights.

    Two sets match on each sample with probability equal to their weighted Jaccard similarity. For each sample, every
    element draws r and c from Gamma(2, 1) and a uniform beta, which quantise its log weight to a step and assign that
    step a cost. The sample is the hash of the (element, step) pair with the minimum cost.
    """
    columns = np.arange(n_samples)
    min_cost = np.full(n_samples, np.inf)
    signature = np.zeros(n_samples, np.uint64)
    for start in range(0, len(elements), ELEMENT_BATCH_SIZE):
        keys = mix64(elements[start : start + ELEMENT_BATCH_SIZE])
        r, log_c, beta = _draw_random_variates(keys, n_samples)
        step = np.floor(
            np.log(weights[start : start + ELEMENT_BATCH_SIZE, None]) / r + beta
        )
        cost = log_c - r * (step - beta + 1)
        best = cost.argmin(axis=0)
        sample = mix64(
            keys[best] + step[best, columns].astype(np.int64).view(np.uint64)
        )
        signature = np.where(cost[best, columns] < min_cost, sample, signature)
        min_cost = np.minimum(cost[best, columns], min_cost)
    return signature


def band_keys(
    elements: np.ndarray, weights: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Return one LSH key per band of ``rows`` samples.

    Sets with similarity s share at least one key with probability 1-(1-s^rows)^bands.
    """
    samples = compute_signature(elements, weights, bands * rows) + np.arange(
        bands * rows, dtype=np.uint64
    )
    return mix64(samples).reshape(bands, rows).sum(axis=1).view(np.int64)


def _draw_random_variates(keys: np.ndarray, n_samples: int) -> tuple[np.ndarray, ...]:
    """Draw r, log c and beta for each key and sample from a SplitMix64 sequence seeded with the full key.

    The minimum over n elements depends on a 1-in-n tail event, so draws can't be reused from a fixed-size pool.
    """
    strides = np.arange(1, 3 * n_samples + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    random_bits = (
        mix64(keys[:, None] + strides).view(np.uint32).reshape(len(keys), 6, n_samples)
    )
    uniform = [(random_bits[:, i] + 0.5) * 2.0**-32 for i in range(5)]
    return (
        -np.log(uniform[0] * uniform[1]),
        np.log(-np.log(uniform[2] * uniform[3])),
        uniform[4],
    )
