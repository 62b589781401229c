"""Labelled training samples for text classifiers, and what their scores share.

A document is held out when ``crc32`` of its id as text leaves 0 modulo 5;
classifiers learn from the other labelled documents only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.pieces import forget_pieces
from rowtide.llm.words import chunks

FOLDS = 5
#: Most documents of each label that a classifier learns from.
SAMPLE_PER_LABEL = 3000


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training; a document without an id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, features: Callable[[list], list[np.ndarray]],
                  per_label: int = SAMPLE_PER_LABEL) -> tuple[list[np.ndarray], np.ndarray, float]:
    """Features and labels of a bounded sample of the training documents, and the share of label 1 among all of them.

    The sample takes the ``per_label`` smallest id hashes of each label, so it does not depend on the
    order of rows.  Only the sampled ids are broadcast, and only feature numbers reach the driver.
    """
    known = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
             .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("label").alias("label")))
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("label") == value).orderBy(order, "doc_id").limit(per_label) for value in (0, 1)]
    sample = docs.select("doc_id", F.make_valid_utf8("text").alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")

    def extract(batches):
        forget_pieces()
        for batch in batches:
            found = [f for group in chunks(batch["text"]) for f in features(group)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["label"], pa.array([f.astype(np.int32) for f in found], pa.list_(pa.int32()))],
                names=["doc_id", "label", "features"])

    rows = sample.mapInArrow(extract, "doc_id long, label int, features array<int>").toArrow().sort_by("doc_id")
    found = [r.values.to_numpy() for r in rows["features"]] if rows.num_rows else []
    total = sum(counts.values())
    return found, rows["label"].to_numpy().astype(np.int8), counts.get(1, 0) / total if total else 0.5


def score_column(score: Callable[[list], np.ndarray]) -> Callable[[Column], Column]:
    """Turn a function from texts to scores into a column function, run on Arrow batches in bounded groups."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        forget_pieces()
        parts = [score(group) for group in chunks(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return lambda text: scored(F.make_valid_utf8(text))


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -35, 35)))


def distinct_by_text(numbers: np.ndarray, texts: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Drop repeats of a feature number within a text; returns feature numbers and text numbers, by text."""
    both = np.unique((texts.astype(np.int64) << bits) | numbers.astype(np.int64))
    return both & ((1 << bits) - 1), both >> bits
