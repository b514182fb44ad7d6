"""Toxicity scores: a linear classifier over character n-grams.

Every n-gram's presence is scaled by its naive Bayes log-count ratio, so that a
few telling strings outweigh the many that all texts share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.ngrams import code_points, gram_codes, held_out, share_of, text_chunks

SIZES = (4, 5)
BITS = 20
#: A score from which a text counts as toxic.
THRESHOLD = 0.3


def _present(texts: list[str | None], place: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, n-gram code) pairs; with ``place``, only codes it maps to a feature (not -1)."""
    points, bounds = code_points(texts)
    found = []
    for size in SIZES:
        codes = gram_codes(points, size, BITS)
        at = np.arange(len(codes)) if place is None else np.flatnonzero(place[codes] >= 0)
        text = np.searchsorted(bounds, at, side="right") - 1
        whole = at + size <= bounds[text + 1]
        value = codes[at] if place is None else place[codes[at]]
        found.append(text[whole].astype(np.int64) << BITS | value[whole])
    pairs = np.unique(np.concatenate(found))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BITS), np.int64)
    for batch in batches:
        toxic = batch.column(1).to_numpy()
        for lo, texts in text_chunks(batch.column(0).to_pylist()):
            text, code = _present(texts)
            for kind in (0, 1):
                counts[kind] += np.bincount(code[toxic[lo + text] == kind], minlength=1 << BITS)
    used = np.flatnonzero(counts.sum(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (used, *counts[:, used])], names=["code", "clean", "toxic"])


@dataclass
class ToxicityModel:
    """Feature of each n-gram code (-1: none), the features' scaled weights and the bias."""

    place: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        out = np.full(len(texts), self.bias)
        for lo, some in text_chunks(texts):
            text, feature = _present(some, self.place)
            np.add.at(out, lo + text, self.weights[feature])
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fit_logistic(rows: np.ndarray, target: np.ndarray, penalty: float, steps: int = 12) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps; the last weight is the bias."""
    rows = np.column_stack([rows, np.ones(len(rows), rows.dtype)])
    ridge = np.full(rows.shape[1], penalty)
    ridge[-1] = 1e-6
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - target) + ridge * weights
        bend = (rows * np.maximum(chance * (1 - chance), 1e-4)[:, None].astype(rows.dtype)).T @ rows
        step = np.linalg.solve(bend + np.diag(ridge), slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, features: int = 768, penalty: float = 2.0) -> ToxicityModel | None:
    """Fit the classifier to at most about ``max_rows`` labelled texts outside the held-out quarter.

    The ``features`` n-grams that tell the classes apart most surely are kept.
    Gives None when either class has no row.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(
        F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))
    ).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_rows / max(1, known.count()))
    # Bounded by max_rows, so that the texts stay where they are.
    chosen = F.broadcast(known.where(share_of(F.col("doc_id"), share)))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic")
    total = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(total) < 2:
        return None

    grams = sample.mapInArrow(_count_grams, "code long, clean long, toxic long").groupBy("code").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    in_toxic, in_clean = (F.col("toxic") + 0.5) / (total[1] + 1), (F.col("clean") + 0.5) / (total[0] + 1)
    ratio = F.log(in_toxic / in_clean)
    # How many standard errors the ratio lies from zero.
    surety = F.abs(ratio) / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    best = grams.select("code", ratio.alias("ratio"), surety.alias("surety")).orderBy(F.desc("surety"), "code").limit(features).collect()
    place = np.full(1 << BITS, -1, np.int32)
    place[[r["code"] for r in best]] = np.arange(len(best))
    ratios = np.array([r["ratio"] for r in best])

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((batch.num_rows, len(ratios)), bool)
            for lo, texts in text_chunks(batch.column(0).to_pylist()):
                text, feature = _present(texts, place)
                found[lo + text, feature] = True
            packed = [r.tobytes() for r in np.packbits(found, axis=1)]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1)], names=["marks", "toxic"])

    rows = sample.mapInArrow(marks, "marks binary, toxic int").collect()  # under 100 bytes a row
    packed = np.frombuffer(b"".join(r["marks"] for r in rows), np.uint8).reshape(len(rows), -1)
    found = np.unpackbits(packed, axis=1, count=len(ratios)).astype(np.float32)
    weights = fit_logistic(found * ratios.astype(np.float32), np.array([r["toxic"] for r in rows]), penalty)
    return ToxicityModel(place, weights[:-1] * ratios, float(weights[-1]))


def score_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> DataFrame:
    """Score every whole text for toxicity, as ``labels.toxic`` marks it.

    Returns doc_id, held_out, score (0 to 1, higher: likelier toxic) and
    predicted (1 from a score of 0.3).  The model learns from at most about
    ``max_rows`` labelled texts outside the held-out quarter, and only from
    texts and toxic.  Null and empty texts get the score of a text without
    features; without labels of both classes every score is 0.  Repeated rows
    each get a row; other columns are ignored.
    """
    model = fit_toxicity(docs, labels, max_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.scores(batch.column(2).to_pylist()) if model else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values)], names=["doc_id", "held_out", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        score, "doc_id long, held_out boolean, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
