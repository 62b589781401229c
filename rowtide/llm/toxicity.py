"""Toxicity classifier: logistic regression fitted online by FTRL-proximal.

Features are hashed word unigrams, bigrams and skip-grams over one word, of
words without punctuation and regardless of the case of A-Z.  Every feature has
its own learning rate, and the L1 term leaves most weights at exactly zero, so
the model is a short list of features that travels to every task.

Null and empty texts have no features and score the intercept.  Rows are
scored one by one, so repeated rows get equal scores, and other columns of a
table do not matter.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame

from rowtide.llm.labelled import (
    SAMPLE_PER_LABEL,
    distinct_by_text,
    logistic,
    score_column,
    training_rows,
)
from rowtide.llm.words import NOT_LETTERS, chained, owners, word_hashes

BITS = 20
#: A score from here on predicts a toxic text.
THRESHOLD = 0.5


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = word_hashes(texts, NOT_LETTERS)
    groups = [(words, owners(offsets)), chained(words, offsets, (1,)), chained(words, offsets, (2,))]
    return np.concatenate([g[0] for g in groups]) >> np.uint64(64 - BITS), np.concatenate([g[1] for g in groups])


def feature_lists(texts: list[str | None]) -> list[np.ndarray]:
    numbers, where = distinct_by_text(*_grams(texts), BITS)
    return np.split(numbers, np.searchsorted(where, np.arange(1, len(texts))))


def follow_leader(rows: list[np.ndarray], labels: np.ndarray, passes: int = 8, alpha: float = 2.0, beta: float = 1.0,
                  l1: float = 8.0, l2: float = 0.0) -> tuple[np.ndarray, float]:
    """Weights and intercept of the model after ``passes`` over the rows in a fixed random order.

    The intercept follows the same rule without the L1 term.
    """
    size = 1 << BITS
    lead, squares = np.zeros(size + 1), np.zeros(size + 1)
    penalty = np.full(size + 1, l1)
    penalty[size] = 0

    def weights(at: np.ndarray) -> np.ndarray:
        z = lead[at]
        over = np.maximum(np.abs(z) - penalty[at], 0)
        return -np.sign(z) * over / ((beta + np.sqrt(squares[at])) / alpha + l2)

    random = np.random.default_rng(11)
    with_intercept = [np.append(r, size) for r in rows]
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            at = with_intercept[i]
            now = weights(at)
            gradient = logistic(now.sum()) - labels[i]
            rate = (np.sqrt(squares[at] + gradient**2) - np.sqrt(squares[at])) / alpha
            lead[at] += gradient - rate * now
            squares[at] += gradient**2
    found = weights(np.arange(size + 1))
    return found[:-1], float(found[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Callable[[Column], Column]:
    """Learn toxicity from ``labels`` (doc_id, toxic) and return a column function from text to score.

    Learns from at most ``per_label`` documents of each label, so that a missed toxic text weighs about
    as much as a wrongly flagged one.  Without labelled documents of both kinds every text scores the
    share of label 1.
    """
    rows, known, share = training_rows(docs, labels, "toxic", feature_lists, per_label)
    if len(set(known.tolist())) < 2:
        return score_column(lambda texts: np.full(len(texts), share))
    weights, intercept = follow_leader(rows, known)
    features = np.flatnonzero(weights)
    values = weights[features]

    def score(texts: list[str | None]) -> np.ndarray:
        used = np.zeros(1 << BITS, bool)
        used[features] = True
        numbers, where = _grams(texts)
        known_only = used[numbers]
        numbers, where = distinct_by_text(numbers[known_only], where[known_only], BITS)
        sums = np.bincount(where, values[np.searchsorted(features, numbers)], len(texts))
        return logistic(sums + intercept)

    return score_column(score)
