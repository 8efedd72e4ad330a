"""Sparse logistic regression on hashed word features with FTRL-Proximal (McMahan et al., 2013)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from listenhouse.llm.arrays import TokenizedTexts, mix64, find_runs, slice_by_bytes

# Word offsets from the start of each n-gram: unigrams, bigrams and skip-grams.
PATTERNS = ((0,), (0, 1), (0, 2), (0, 3))
# Word prefixes of these lengths are also features, so that inflected forms share weights.
STEM_LETTERS = (4, 5)
# The intercept feature, present in every text.
BIAS = 0
# Scoring prefilters features with a lookup table indexed by this many leading hash bits.
FILTER_BITS = 20


@dataclass(frozen=True)
class FtrlConfig:
    """Hyperparameters for FTRL-Proximal training.

    The per-feature learning rate is `alpha / (beta + sqrt(sum of squared gradients))`. A weight
    stays exactly zero while its accumulated gradient is below `l1` per pass. Features that occur
    in fewer than `min_texts` texts are dropped.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.7
    l2: float = 0.0
    passes: int = 16
    min_texts: int = 2

    def fit(self, texts: pa.ChunkedArray, labels: np.ndarray) -> "LinearModel":
        """Train a model with online updates, one text at a time. Labels must be 0 or 1."""
        features, examples = self._examples(texts)
        z = np.zeros(len(features))
        sq_grad_sums = np.zeros(len(features))
        rng, step = np.random.default_rng(0), 0
        for _ in range(self.passes):
            for i in rng.permutation(len(examples)).tolist():
                active = examples[i].astype(np.intp)
                step = step + 1
                active_z = z[active]
                active_sq_sums = sq_grad_sums[active]
                grad_norms = np.sqrt(active_sq_sums)
                weights = self._weights(
                    active_z, grad_norms, max(step / len(examples), 1)
                )
                gradient = (1 + math.tanh(weights.sum() / 2)) / 2 - labels[i]
                active_sq_sums = sq_grad_sums[active] = active_sq_sums + gradient**2
                sigma = (np.sqrt(active_sq_sums) - grad_norms) / self.alpha
                z[active] = active_z + gradient - sigma * weights
        weights = self._weights(z, np.sqrt(sq_grad_sums), self.passes)
        return LinearModel(features[weights != 0], weights[weights != 0])

    def _weights(
        self, z: np.ndarray, grad_norms: np.ndarray, passes: float
    ) -> np.ndarray:
        """Compute the closed-form weights. The bias at index 0 is exempt from the L1 penalty."""
        l1_shrinkage = z.clip(-self.l1 * passes, self.l1 * passes)
        l1_shrinkage[0] = 0
        return (l1_shrinkage - z) / ((self.beta + grad_norms) / self.alpha + self.l2)

    def _examples(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the feature vocabulary and each text's indices into it."""
        examples = [
            row
            for chunk in slice_by_bytes(texts)
            for row in _feature_sets(texts[chunk])
        ]
        all_hashes = np.concatenate(examples)
        all_hashes.sort()
        shifted = all_hashes[self.min_texts - 1 :]
        frequent = shifted[shifted == all_hashes[: len(shifted)]]
        features = np.union1d(
            frequent[find_runs(frequent)[0]], np.array([BIAS], np.uint64)
        )
        for i, row in enumerate(examples):
            indices = features.searchsorted(row) % len(features)
            examples[i] = indices[features[indices] == row].astype(np.int32)
        return features, examples


@dataclass(frozen=True)
class LinearModel:
    """A sparse linear model: feature hashes in ascending order and their nonzero weights."""

    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the sigmoid of the summed weights of each text's distinct features."""
        margins = np.full(len(texts), self.weights[self.features == BIAS].sum())
        prefilter = np.zeros(1 << FILTER_BITS, bool)
        prefilter[self.features >> 64 - FILTER_BITS] = True
        for chunk in slice_by_bytes(texts):
            for text_indices, hashes in hashed_features(texts[chunk]):
                candidates = prefilter[
                    (hashes >> 64 - FILTER_BITS).view(np.int64)
                ].nonzero()[0]
                indices = (
                    self.features.searchsorted(hashes[candidates], side="right") - 1
                )
                is_known = self.features[indices] == hashes[candidates]
                pairs = np.sort(
                    text_indices[candidates[is_known]] << 32 | indices[is_known]
                )
                pairs = pairs[find_runs(pairs)[0]]
                np.add.at(margins[chunk], pairs >> 32, self.weights[pairs & 0xFFFFFFFF])
        return (1 + np.tanh(margins / 2)) / 2


def hashed_features(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and 64-bit hashes of all occurrences of each feature type."""
    tokens = TokenizedTexts(texts.fill_null("").to_pylist())
    words = tokens.hashes()
    text_indices = np.repeat(np.arange(len(texts)), tokens.per_text)
    for stem_length in STEM_LETTERS:
        yield text_indices, tokens.hashes(stem_length) + np.uint64(stem_length)
    for pattern in PATTERNS:
        shifted = text_indices[pattern[-1] :]
        in_same_text = text_indices[: len(shifted)] == shifted
        hashes = words[: len(shifted)]
        for offset in pattern[1:]:
            hashes = (
                mix64(hashes + np.uint64(offset))
                + words[offset : offset + len(shifted)]
            )
        yield shifted[in_same_text], hashes[in_same_text]


def _feature_sets(texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
    by_pattern = [
        np.split(hashes, text_indices.searchsorted(np.arange(1, len(texts))))
        for text_indices, hashes in hashed_features(texts)
    ]
    for text_features in zip(*by_pattern):
        hashes = np.sort(np.concatenate([np.array([BIAS], np.uint64), *text_features]))
        yield hashes[find_runs(hashes)[0]]
