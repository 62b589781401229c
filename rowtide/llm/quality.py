"""Quality classifier: a linear support vector machine over naive Bayes features.

Each text is a set of n-gram indicators: word unigrams and bigrams, and runs of
one to three word *shapes* (letter case, digits and punctuation without the
letters themselves, with a mark on a word that repeats the one before).  An
indicator is scaled by the log-count ratio of its n-gram between good and poor
training documents.  A linear hinge-loss model is then fitted to the scaled
indicators by dual coordinate descent.  Its margins become scores between 0 and
1 by a logistic curve fitted on training documents that the model has not seen.

Null and empty texts have no n-grams and get the score of the intercept.
Rows are scored one by one, so repeated rows get equal scores, and other
columns of a table do not matter.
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
from rowtide.llm.words import WHITE_SPACE, chained, hash_buffer, join_texts, mix, owners

BITS = 18
#: An n-gram counts when at least so many sampled documents have it.
LEAST_DOCUMENTS = 4
#: A score from here on predicts good quality.
THRESHOLD = 0.3


def _shapes() -> bytes:
    out = bytearray(range(256))
    for b in range(256):
        c = chr(b)
        out[b] = ord("a" if b >= 128 or c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c)
    for b in WHITE_SPACE:
        out[b] = ord(" ")
    return bytes(out)


SHAPES = _shapes()


def text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram numbers of the texts and the text number of each."""
    buffer, positions = join_texts(texts)
    starts, words = hash_buffer(buffer)
    offsets = np.append(np.searchsorted(starts, positions), len(starts))
    outline = np.frombuffer(buffer.translate(SHAPES), np.uint8)
    changes = np.append(True, outline[1:] != outline[:-1]) if len(outline) else np.zeros(0, bool)
    shapes = hash_buffer(outline[changes].tobytes())[1]
    repeats = np.zeros(len(words), bool)
    repeats[1:] = words[1:] == words[:-1]
    shapes = mix(shapes + np.where(repeats, np.uint64(2), np.uint64(1)))
    groups = [(words, owners(offsets)), chained(words, offsets, (1,)), (shapes, owners(offsets)),
              chained(shapes, offsets, (1,)), chained(shapes, offsets, (1, 2))]
    numbers = np.concatenate([g[0] for g in groups]) >> np.uint64(64 - BITS)
    return distinct_by_text(numbers, np.concatenate([g[1] for g in groups]), BITS)


def feature_lists(texts: list[str | None]) -> list[np.ndarray]:
    numbers, where = text_features(texts)
    return np.split(numbers, np.searchsorted(where, np.arange(1, len(texts))))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log ratio of each n-gram's smoothed share among label 1 to that among label 0; 0 for rare n-grams."""
    counts = np.zeros((2, 1 << BITS))
    for row, label in zip(rows, labels, strict=True):
        counts[label, row] += 1
    shares = (counts + 1) / (counts + 1).sum(1, keepdims=True)
    return np.where(counts.sum(0) >= LEAST_DOCUMENTS, np.log(shares[1] / shares[0]), 0)


def descend(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 0.1,
            passes: int = 12) -> np.ndarray:
    """Weights of the hinge-loss model by dual coordinate descent; the last weight is the intercept.

    Each step solves one document's dual variable exactly, within 0 and its cost.  Costs weigh both
    labels alike.
    """
    signs = np.where(labels == 1, 1.0, -1.0)
    share = np.clip(np.mean(labels == 1), 1e-6, 1 - 1e-6)
    costs = cost * np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    norms = np.array([np.sum(ratios[r] ** 2) + 1 for r in rows])
    weights, dual = np.zeros(len(ratios) + 1), np.zeros(len(rows))
    random = np.random.default_rng(7)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            scaled = ratios[rows[i]]
            slope = signs[i] * (weights[rows[i]] @ scaled + weights[-1]) - 1
            new = min(max(dual[i] - slope / norms[i], 0), costs[i])
            if new != dual[i]:
                weights[rows[i]] += (step := (new - dual[i]) * signs[i]) * scaled
                weights[-1] += step
                dual[i] = new
    return weights


def calibrate(margins: np.ndarray, labels: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and intercept of the logistic curve from margins to the chance of label 1, whose share is given."""
    positive = labels == 1
    targets = np.where(positive, (positive.sum() + 1) / (positive.sum() + 2), 1 / ((~positive).sum() + 2))
    importance = np.where(positive, share / max(positive.mean(), 1e-6), (1 - share) / max((~positive).mean(), 1e-6))
    features, curve = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        chance = logistic(features @ curve)
        slope = features.T @ (importance * (chance - targets)) + 1e-3 * (curve - [1, 0])
        bend = (features * (importance * chance * (1 - chance))[:, None]).T @ features + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        curve -= step * min(1, 2 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return float(max(curve[0], 1e-3)), float(curve[1])


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Callable[[Column], Column]:
    """Learn quality from ``labels`` (doc_id, quality) and return a column function from text to score.

    Learns from at most ``per_label`` documents of each label.  Without labelled documents of both kinds
    every text scores the share of label 1.
    """
    rows, known, share = training_rows(docs, labels, "quality", feature_lists, per_label)
    if len(set(known.tolist())) < 2:
        return score_column(lambda texts: np.full(len(texts), share))
    apart = np.arange(len(rows)) % 5 == 0
    ratios = log_count_ratios([r for r, a in zip(rows, apart, strict=True) if not a], known[~apart])
    weights = descend([r for r, a in zip(rows, apart, strict=True) if not a], known[~apart], ratios)
    scaled, bias = (weights[:-1] * ratios).astype(np.float32), weights[-1]
    margins = np.array([scaled[r].sum(dtype=np.float64) + bias for r in rows])
    checked = apart if len(set(known[apart].tolist())) == 2 else np.ones(len(rows), bool)
    slope, intercept = calibrate(margins[checked], known[checked], share)

    def score(texts: list[str | None]) -> np.ndarray:
        numbers, where = text_features(texts)
        sums = np.bincount(where, scaled[numbers], len(texts))
        return logistic(slope * (sums + bias) + intercept)

    return score_column(score)
