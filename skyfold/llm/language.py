"""Language identification with string kernels.

Two passages are alike when they have the same character n-grams, whatever their
number (a blended-spectrum presence kernel).  Nyström landmarks stand for the
training rows, and one kernel ridge regression per language gives the scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.ngrams import code_points, gram_codes, held_out, share_of

SIZES = (1, 2, 3)
BITS = 12
#: Characters of a passage; longer texts are scored passage by passage.
PASSAGE = 1000
BATCH = 512
UNDETERMINED = "und"


def presence(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of n-gram presence, one per passage, with the text each belongs to.

    The matrices have at most BATCH rows, so memory doesn't grow with a text.
    """
    points, bounds = code_points(texts)
    lengths = np.diff(bounds)
    pieces = np.maximum(1, -(-lengths // PASSAGE))
    owner = np.repeat(np.arange(len(texts)), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = bounds[owner] + nth * PASSAGE
    stops = np.minimum(starts + PASSAGE, bounds[owner + 1])
    for lo in range(0, len(owner), BATCH):
        a, b = starts[lo : lo + BATCH], stops[lo : lo + BATCH]
        found = np.zeros((len(a), len(SIZES) << BITS), np.float32)
        part = points[a[0] : b[-1]]
        row = np.repeat(np.arange(len(a)), b - a)
        left = np.repeat(b, b - a) - np.arange(a[0], b[-1])
        for k, size in enumerate(SIZES):
            codes = gram_codes(part, size, BITS).astype(np.int64)
            whole = left[: len(codes)] >= size
            found.reshape(-1)[row[: len(codes)][whole] * found.shape[1] + (k << BITS) + codes[whole]] = 1
        yield found, owner[lo : lo + BATCH]


def _scaled(found: np.ndarray) -> np.ndarray:
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


@dataclass
class KernelClassifier:
    """Landmark passages and, per language, the weights of their kernel values."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], labels: list[str], landmarks: int = 128, ridge: float = 0.1) -> KernelClassifier:
        """Kernel ridge regression on the Nyström approximation of the kernel.

        ``texts`` should be of passage size; landmarks are taken in turn from each language.
        Only the landmarks' n-grams are kept, those of the other rows a batch at a time.
        """
        languages = sorted(set(labels))
        seen: Counter[str] = Counter()
        turn = [(seen.update([x]) or seen[x], x) for x in labels]
        first = sorted(range(len(labels)), key=turn.__getitem__)[:landmarks]
        chosen = np.concatenate([_scaled(found) for found, _ in presence([texts[k] for k in first])])
        kernel, among = np.concatenate([_scaled(found) @ chosen.T for found, _ in presence(texts)]), chosen @ chosen.T
        target = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
        # Each language counts the same, however many rows it has.
        weight = (1 / (target > 0).sum(axis=0))[[languages.index(x) for x in labels]] * len(labels) / len(languages)
        left = kernel.T @ (kernel * weight[:, None]) + ridge * (among + 1e-3 * np.eye(len(among)))
        return cls(languages, chosen, np.linalg.solve(left, kernel.T @ (target * weight[:, None])).astype(np.float32))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Shares (0 to 1) of each language per text: the mean over its passages."""
        total = np.zeros((len(texts), len(self.languages)))
        for found, owner in presence(texts):
            values = (_scaled(found) @ self.landmarks.T) @ self.weights
            np.add.at(total, owner, np.exp(3 * np.clip(values, -2, 2)))
        return total / total.sum(axis=1, keepdims=True)


def training_passages(docs: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` labelled passages of each language, one from a document.

    Documents that are held out never take part.
    """
    labelled = docs.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out(F.col("doc_id"))
    )
    counts = labelled.groupBy("lang").count().collect()  # one row per language
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col("lang") == row["lang"], min(1.0, per_language / row["count"])).otherwise(share)
    pieces = F.ceil(F.length("text") / PASSAGE)
    start = F.pmod(F.xxhash64("doc_id"), pieces) * PASSAGE + 1
    return labelled.where(share_of(F.col("doc_id"), share)).select(
        "doc_id", "lang", F.col("text").substr(start.cast("int"), F.lit(PASSAGE)).alias("text")
    )


def predict_language(docs: DataFrame, per_language: int = 500, landmarks: int = 128) -> DataFrame:
    """Predict the language of every whole text.

    The model is fitted to a bounded sample, about ``per_language`` passages of
    each value of lang outside the held-out quarter; only texts and lang teach it.
    Returns doc_id, held_out, lang_pred and score (0 to 1).  A text that is
    null or has no letter is ``und`` with score 0, and so is every text if no
    row is labelled.  Repeated rows each get a row; other columns are ignored.
    """
    sample = training_passages(docs, per_language).orderBy("doc_id", "text").collect()
    model = KernelClassifier.fit([r["text"] for r in sample], [r["lang"] for r in sample], landmarks) if sample else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 200):
                part = batch.slice(lo, 200)
                shares = model.scores(part.column(3).to_pylist()) if model else np.zeros((part.num_rows, 1))
                best = shares.argmax(axis=1)
                known = part.column(2).to_numpy(zero_copy_only=False) & (model is not None)
                names = [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(names), pa.array(np.where(known, shares.max(axis=1), 0.0))],
                    names=["doc_id", "held_out", "lang_pred", "score"],
                )

    return docs.select(
        F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"),
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"), "text",
    ).mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")
