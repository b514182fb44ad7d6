"""Quality scores: a small neural network over random-indexing word vectors.

Every word has a fixed random index vector; a word's meaning is the sum of the
index vectors that stood next to it anywhere in the corpus.  A document is the
pool of its words' vectors, and a two-layer network turns it into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.llm.ngrams import share_of
from skyfold.llm.words import small_batches, text_words

#: Hash buckets for words, numbers in a vector, and neighbours on each side that shape it.
BITS, SIZE, NEAR = 14, 48, 2
#: Words of a window; a document's vector also holds the extremes over its windows.
WINDOW = 32
#: Windows whose word vectors are looked up at once.
BLOCK = 1024
#: Parts in which the tasks' sums are added up.
PARTS = 16
#: A score from which a text counts as good.
THRESHOLD = 0.3
_MARKS = re.compile(rb"([!-/:-@\[-`{-~]+)")


def held_out(doc_id: Column) -> Column:
    """The fifth of documents whose labels teach nothing: crc32 of the id as text, modulo 5, is 0."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word of a binary column, and each row's offsets; runs of punctuation are words too."""
    words, bounds = text_words(pa.array([_MARKS.sub(rb" \1 ", t or b"") for t in texts.to_pylist()], pa.binary()), fold_case=False)
    return (words >> np.uint64(64 - BITS)).astype(np.int32), bounds


def index_vectors() -> np.ndarray:
    """The random index vector of each bucket: a few places hold 1 or -1, the rest 0."""
    draw = np.random.default_rng(0).random((1 << BITS, SIZE))
    return ((draw > 0.9).astype(np.int8) - (draw < 0.1)).astype(np.float32)


def _add_contexts(total: np.ndarray, index: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> None:
    """Add to every word's row the index vectors of its neighbours in the same text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for lo in range(0, len(words), BLOCK * WINDOW):
        hi = min(lo + BLOCK * WINDOW, len(words))
        first, last = max(0, lo - NEAR), min(len(words), hi + NEAR)
        own, vectors = text[first:last], index[words[first:last]]
        around = np.zeros((last - first, SIZE), np.float32)
        for k in range(1, NEAR + 1):
            same = (own[k:] == own[:-k])[:, None]
            around[:-k] += vectors[k:] * same
            around[k:] += vectors[:-k] * same
        here, around = words[lo:hi], around[lo - first : hi - first]
        order = np.argsort(here, kind="stable")
        starts = np.flatnonzero(np.diff(here[order], prepend=-1))
        total[here[order][starts]] += np.add.reduceat(around[order], starts, axis=0)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Vectors of length one for all word buckets, from every text of a one-column table."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, index = np.zeros((1 << BITS, SIZE), np.float32), index_vectors()
        for batch in small_batches(batches, rows=500, size=4 << 20):
            words, bounds = word_buckets(batch.column(0))
            if len(words):
                _add_contexts(total, index, words, bounds)
        parts = [part.tobytes() for part in np.split(total, PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], names=["slice", "part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[k] = total.get(k, 0) + np.frombuffer(part, np.float32).astype(float)
        sums = [v.astype(np.float32).tobytes() for v in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(sums, pa.binary())], names=["slice", "part"])

    # Tasks read the sums one after another, so none ever holds more than a single table.
    kind = "slice int, part binary"
    rows = texts.mapInArrow(gather, kind).repartition(PARTS, "slice").mapInArrow(add, kind).collect()
    if not rows:
        return np.zeros((1 << BITS, SIZE), np.float32)
    total = np.concatenate([np.frombuffer(r["part"], np.float32) for r in sorted(rows)]).reshape(-1, SIZE)
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per text, from the mean word vectors of its windows.

    It holds their mean, least and greatest values, their mean and greatest
    lengths, which are large where words repeat, and the log of the word count.
    """
    words, bounds = word_buckets(texts)
    count = -(-np.diff(bounds) // WINDOW)
    owner = np.repeat(np.arange(len(count)), count)
    starts = bounds[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    stops = np.minimum(starts + WINDOW, bounds[owner + 1])
    sums = np.empty((len(starts), SIZE), np.float32)
    for lo in range(0, len(starts), BLOCK):
        first = starts[lo : lo + BLOCK]
        sums[lo : lo + BLOCK] = np.add.reduceat(vectors[words[first[0] : stops[min(lo + BLOCK, len(stops)) - 1]]], first - first[0], axis=0)
    out = np.zeros((len(count), 3 * SIZE + 3), np.float32)
    some = np.flatnonzero(count)
    if len(some):
        at = np.flatnonzero(np.diff(owner, prepend=-1))
        means = sums / (stops - starts)[:, None]
        # Short last windows are noisy: they only count where they are the only one.
        means[(stops - starts < WINDOW // 2) & (starts > bounds[owner])] = np.nan
        out[some, :SIZE] = np.add.reduceat(sums, at, axis=0) / np.diff(bounds)[some][:, None]
        out[some, SIZE : 2 * SIZE] = np.fmin.reduceat(means, at, axis=0)
        out[some, 2 * SIZE : -3] = np.fmax.reduceat(means, at, axis=0)
        lengths = np.linalg.norm(means, axis=1)
        out[some, -3] = np.add.reduceat(np.nan_to_num(lengths), at) / count[some]
        out[some, -2] = np.fmax.reduceat(lengths, at)
    out[:, -1] = np.log1p(np.diff(bounds))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    """Two layers over scaled inputs; ``heat`` divides the output so that scores are true probabilities."""

    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    heat: float = 1.0

    def _hidden(self, rows: np.ndarray) -> np.ndarray:
        return np.tanh((rows - self.mean) / self.spread @ self.layers[0] + self.layers[1])

    def outputs(self, rows: np.ndarray) -> np.ndarray:
        return self._hidden(rows) @ self.layers[2] + self.layers[3]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.outputs(rows) / self.heat)

    @classmethod
    def fit(cls, rows: np.ndarray, target: np.ndarray, hidden: int = 24, epochs: int = 60, decay: float = 1e-3) -> Network:
        """Train with Adam on four fifths of the rows and set the heat on the rest."""
        draw = np.random.default_rng(1)
        net = cls(rows.mean(axis=0), rows.std(axis=0) + 1e-6, [
            draw.standard_normal((rows.shape[1], hidden)) / np.sqrt(rows.shape[1]), np.zeros(hidden),
            draw.standard_normal(hidden) / np.sqrt(hidden), np.zeros(1),
        ])
        order = draw.permutation(len(rows))
        apart, order = order[: len(rows) // 5], order[len(rows) // 5 :]
        slope, square, step = [np.zeros_like(x) for x in net.layers], [np.zeros_like(x) for x in net.layers], 0
        for _ in range(epochs):
            draw.shuffle(order)
            for lo in range(0, len(order), 128):
                some, step = order[lo : lo + 128], step + 1
                inside = net._hidden(rows[some])
                miss = (_sigmoid(inside @ net.layers[2] + net.layers[3]) - target[some]) / len(some)
                back = miss[:, None] * net.layers[2] * (1 - inside**2)
                scaled = (rows[some] - net.mean) / net.spread
                now = [scaled.T @ back + decay * net.layers[0], back.sum(axis=0), inside.T @ miss + decay * net.layers[2], miss.sum(keepdims=True)]
                for k, g in enumerate(now):
                    slope[k] = 0.9 * slope[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    net.layers[k] = net.layers[k] - 0.003 * slope[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        if len(apart):
            out, wanted = net.outputs(rows[apart]), target[apart]
            heats = np.geomspace(0.25, 8, 61)
            loss = [np.logaddexp(0, np.where(wanted == 1, -out, out) / heat).mean() for heat in heats]
            net.heat = float(heats[int(np.argmin(loss))])
        return net


def fit_quality(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, max_rows: int) -> Network | None:
    """Fit the network to at most about ``max_rows`` labelled texts outside the held-out fifth; None without both classes."""
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))
    ).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, max_rows / max(1, known.count()))
    # Bounded by max_rows, so that the texts stay where they are.
    chosen = F.broadcast(known.where(share_of(F.col("doc_id"), share)))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, rows=500, size=4 << 20):
            rows = [r.tobytes() for r in pooled(batch.column(1), vectors)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary()), batch.column(2)], names=["doc_id", "pool", "quality"])

    sample = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(chosen, "doc_id").select(F.col("doc_id").cast("long"), "text", "quality")
    rows = sorted(sample.mapInArrow(pool, "doc_id long, pool binary, quality int").collect())  # under 600 bytes a row
    target = np.array([r["quality"] for r in rows], float)
    if len(set(target)) < 2:
        return None
    return Network.fit(np.frombuffer(b"".join(r["pool"] for r in rows), np.float32).reshape(len(rows), -1), target)


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> DataFrame:
    """Score every whole text for quality, as ``labels.quality`` marks it.

    Returns doc_id, held_out, score (0 to 1, higher: likelier good) and predicted
    (1 from a score of 0.3).  Word vectors come from all texts; the network
    learns from at most about ``max_rows`` labelled texts outside the held-out
    fifth.  Null and empty texts have no words and get the score of a zero
    vector; without labels of both classes every score is 0.  Repeated rows
    each get a row; other columns are ignored.
    """
    vectors = word_vectors(docs.select(F.col("text").cast("binary").alias("text")))
    model = fit_quality(docs, labels, vectors, max_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, rows=500, size=4 << 20):
            values = model.scores(pooled(batch.column(2), vectors)) if model else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values, pa.float64())], names=["doc_id", "held_out", "score"])

    scored = docs.select(
        F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("binary").alias("text")
    ).mapInArrow(score, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
