"""Benchmark decontamination by latent semantic retrieval.

Passages of documents and benchmark items become TF-IDF vectors, reduced by a
randomised SVD over all of them.  Items near a passage there are candidates; a longest common
subsequence and the item's answer then decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold import session
from skyfold.llm.words import LOWER, few_rows_a_batch, mixed, small_batches, text_words

#: Words of a passage that the dimensions are fitted to, and the step from one to the next.
PASSAGE, STEP = 32, 8
#: Words of the passages that items are looked for in.  Items of fewer words than LONG
#: get the shorter ones, so that other words don't drown them.
SHORT, MIDDLE, LONG = 8, 16, 16
#: Hash buckets for words, and latent dimensions.
BITS, RANK = 14, 64
#: Least cosine of a candidate: so low that reworded items pass, as the words decide in the end.
COSINE = {SHORT: 0.3, MIDDLE: 0.45}
#: Share of an item's words, in order, and of its answer's words that a document must hold.
IN_ORDER, IN_ANSWER = 0.7, 0.5
#: Columns of the sketch that the SVD starts from, and the slices in which it is added up.
COLUMNS, PARTS = 128, 16
#: Item passages searched for in one run over the documents.
BLOCK = 20_000
#: Lower-cases A-Z and turns ASCII punctuation into spaces.
PLAIN = bytes(int(LOWER[c]) if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return text_words(pa.array([(t or b"").translate(PLAIN) for t in texts.to_pylist()], pa.binary()), fold_case=False)


def _buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - BITS)).astype(np.int64)


def _steps(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each run of STEP words, and the text it belongs to."""
    count = -(-np.diff(bounds) // STEP)
    text = np.repeat(np.arange(len(count)), count)
    return bounds[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STEP, text


def _step_sums(words: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of ``table`` rows over each run of STEP words, its first word and its text."""
    starts, text = _steps(bounds)
    if not len(starts):
        return np.empty((0, table.shape[1]), np.float32), starts, text
    # Short last runs are filled up with a word that weighs nothing.
    place = starts[:, None] + np.arange(STEP)
    inside = place < bounds[text + 1][:, None]
    bucket = np.where(inside, _buckets(words)[np.minimum(place, len(words) - 1)], len(table)).T
    table = np.concatenate([table, np.zeros((1, table.shape[1]), table.dtype)])
    sums = table[bucket[0]]
    for some in bucket[1:]:
        sums += table[some]
    return sums, starts, text


def _passages(sums: np.ndarray, starts: np.ndarray, text: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of length one of all passages of ``size`` words, from the sums of their steps.

    Gives each one's first word and text too; a shorter text is one passage.
    """
    total = sums.copy()
    for k in range(1, size // STEP):
        same = text[k:] == text[:-k]
        total[:-k] += sums[k:] * same[:, None]
    whole = (starts + size < bounds[text + 1] + STEP) | (starts == bounds[text])
    return _normal(total[whole]), starts[whole], text[whole]


@dataclass
class WordSums:
    """What the words of all texts add up to, by bucket: how many texts hold each, and a sketch of all passages.

    The sketch adds every passage of PASSAGE words, with a random sign, to one
    of COLUMNS columns.  The columns then have the main directions of the whole
    matrix of passages, which is never built.
    """

    texts: int
    times: np.ndarray
    sketch: np.ndarray

    @classmethod
    def empty(cls) -> WordSums:
        return cls(0, np.zeros(1 << BITS, np.int64), np.zeros((1 << BITS) * COLUMNS, np.float32))

    def add(self, keys: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> None:
        """Add texts; their keys draw the columns and signs."""
        text, bucket = np.repeat(np.arange(len(keys)), np.diff(bounds)), _buckets(words)
        seen = np.zeros((len(keys), 1 << BITS), bool)
        seen[text, bucket] = True
        self.times += np.count_nonzero(seen, axis=0)
        count = -(-np.diff(bounds) // PASSAGE)
        owner = np.repeat(np.arange(len(keys)), count)
        place = np.arange(len(owner)) - (np.cumsum(count) - count)[owner]
        drawn = mixed(mixed(keys.astype(np.uint64) + np.uint64(1))[owner] + place.astype(np.uint64))
        sizes = np.minimum(PASSAGE, np.diff(bounds)[owner] - place * PASSAGE)
        column = (drawn >> np.uint64(1)) % np.uint64(COLUMNS)
        sign = np.where(drawn & np.uint64(1), np.float32(1), np.float32(-1))
        np.add.at(self.sketch, bucket * COLUMNS + np.repeat(column.astype(np.int64), sizes), np.repeat(sign, sizes))
        self.texts += len(keys)


def _sum_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = WordSums.empty()
    for batch in small_batches(batches, rows=500, size=4 << 20):
        sums.add(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False), *_words(batch.column(1)))
    if sums.texts:
        times, parts = np.split(sums.times, PARTS), np.split(sums.sketch, PARTS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(PARTS), pa.int32()), pa.array([sums.texts] * PARTS, pa.int64()),
             pa.array([t.tobytes() for t in times], pa.binary()), pa.array([p.tobytes() for p in parts], pa.binary())],
            names=["slice", "texts", "times", "sketch"],
        )


def _add_sums(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, times, sketch = 0, 0, 0
    for batch in parts:
        for _, count, held, part in zip(*(batch.column(i).to_pylist() for i in range(4))):
            texts, times, sketch = texts + count, times + np.frombuffer(held, np.int64), sketch + np.frombuffer(part, np.float32)
    columns = [pa.array([key[0].as_py()], pa.int32()), pa.array([texts]), pa.array([times.tobytes()], pa.binary()), pa.array([sketch.tobytes()], pa.binary())]
    yield pa.RecordBatch.from_arrays(columns, names=["slice", "texts", "times", "sketch"])


def word_sums(docs: DataFrame) -> WordSums:
    """The sums over every document (doc_id, text), added up by Spark slice by slice."""
    kind = "slice int, texts long, times binary, sketch binary"
    sums = sorted(docs.mapInArrow(_sum_words, kind).groupBy("slice").applyInArrow(_add_sums, kind).collect())
    if not sums:
        return WordSums.empty()
    return WordSums(sums[0]["texts"], np.concatenate([np.frombuffer(r["times"], np.int64) for r in sums]),
                    np.concatenate([np.frombuffer(r["sketch"], np.float32) for r in sums]))


def latent_table(docs: WordSums, items: WordSums) -> np.ndarray:
    """Per word bucket its weight in each latent dimension, scaled to equal spread.

    Words weigh by their inverse document frequency.  Documents and items count
    for the same in the SVD, so that its dimensions tell the items apart in a
    corpus of any size.
    """
    rarity = np.log((docs.texts + 1) / (docs.times + 1)).astype(np.float32) + np.float32(0.01)
    both = [part.sketch.reshape(-1, COLUMNS) * rarity[:, None] for part in (docs, items)]
    left, size, _ = np.linalg.svd(np.hstack([part / max(np.linalg.norm(part), 1e-9) for part in both]), full_matrices=False)
    return (left[:, :RANK] * rarity[:, None] / np.maximum(size[:RANK], size[0] * 1e-3)).astype(np.float32)


def common_subsequence(left: list[int], right: list[int]) -> int:
    """Length of the longest common subsequence, with a row of the table as bits of one integer."""
    places: dict[int, int] = {}
    for k, word in enumerate(left):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(left)) - 1
    row = full
    for word in right:
        met = row & places.get(word, 0)
        row = (row + met | row - met) & full
    return len(left) - row.bit_count()


@dataclass
class Items:
    """Benchmark items: ids, words, answer words, and by passage size the latent vectors with their items."""

    ids: list[int]
    words: list[list[int]]
    answers: list[set[int]]
    sized: list[tuple[int, np.ndarray, np.ndarray]]

    def __post_init__(self) -> None:
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        self.known, self.codes = np.unique(np.concatenate([np.array(w, np.uint64) for w in self.words]), return_inverse=True)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def present(self, words: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        """Which texts hold which of the items' words."""
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        hit = self.known[at] == words
        out = np.zeros((texts, len(self.known)), bool)
        out[text[hit], at[hit]] = True
        return out

    def held(self, present: np.ndarray, text: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Whether each text holds enough of the words of its item, in any order."""
        out = np.empty(len(item), bool)
        for lo in range(0, len(item), 10_000):
            some = item[lo : lo + 10_000]
            sizes = self.lengths[some]
            first = np.cumsum(sizes) - sizes
            place = np.repeat(self.starts[some] - first, sizes) + np.arange(sizes.sum())
            there = present[np.repeat(text[lo : lo + 10_000], sizes), self.codes[place]]
            out[lo : lo + 10_000] = np.add.reduceat(there, first, dtype=np.int64) >= IN_ORDER * sizes
        return out


def _normal(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _items(rows: list, table: np.ndarray) -> Items:
    words, bounds = _words(pa.array([r["text"].encode() for r in rows], pa.binary()))
    ends, at = _words(pa.array([r["answer"].encode() for r in rows], pa.binary()))
    sums, sized = _step_sums(words, bounds, table), []
    for size in (SHORT, MIDDLE):
        vectors, _, owner = _passages(*sums, bounds, size)
        own = (np.diff(bounds)[owner] >= LONG) == (size == MIDDLE)
        sized.append((size, vectors[own], owner[own]))
    each = [words[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    return Items([r["item_id"] for r in rows], each, [set(ends[a:b].tolist()) for a, b in zip(at, at[1:])], sized)


def _item_sums(rows: list) -> WordSums:
    sums = WordSums.empty()
    for lo in range(0, len(rows), 500):
        texts = pa.array([r["text"].encode() for r in rows[lo : lo + 500]], pa.binary())
        sums.add(np.arange(lo, lo + len(texts)), *_words(texts))
    return sums


def _search(items: Items, table: np.ndarray):
    # So few texts that the table of their words has 16 MB at most.
    most = max(1, min(500, (1 << 24) // len(items.known)))

    def confirmed(own: np.ndarray, start: int, item: int) -> float:
        """Share of the item's words in order around a passage; 0 if the answer isn't there."""
        wanted = items.words[item]
        near = own[max(0, start - len(wanted)) : start + PASSAGE + len(wanted)].tolist()
        there = set(near)
        if sum(map(there.__contains__, wanted)) < IN_ORDER * len(wanted):
            return 0.0
        share = common_subsequence(wanted, near) / len(wanted)
        answer = items.answers[item]
        held = len(answer & there) / len(answer) if answer else 1.0
        return share if share >= IN_ORDER and held >= IN_ANSWER else 0.0

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, rows=most, size=1 << 20):
            words, bounds = _words(batch.column(1))
            sums = _step_sums(words, bounds, table)
            best: dict[tuple[int, int], float] = {}
            present = items.present(words, np.repeat(np.arange(batch.num_rows), np.diff(bounds)), batch.num_rows)
            for size, wanted, owner in items.sized:
                if not len(wanted):
                    continue
                vectors, starts, text = _passages(*sums, bounds, size)
                for lo in range(0, len(vectors), 4096):
                    passage, column = np.divmod(np.flatnonzero(vectors[lo : lo + 4096] @ wanted.T >= COSINE[size]), len(wanted))
                    passage, item = passage + lo, owner[column]
                    # Most chance candidates go at once: their text lacks too many of the item's words.
                    first = text[lo]
                    enough = np.zeros((text[min(lo + 4096, len(text)) - 1] - first + 1, len(items.ids)), bool)
                    enough[text[passage] - first, item] = True
                    there, wanted_item = np.nonzero(enough)
                    enough[there, wanted_item] = items.held(present, there + first, wanted_item)
                    held = enough[text[passage] - first, item]
                    for p, i in set(zip(passage[held].tolist(), item[held].tolist())):
                        t = int(text[p])
                        share = confirmed(words[bounds[t] : bounds[t + 1]], int(starts[p] - bounds[t]), i)
                        if share > best.get((t, i), 0):
                            best[t, i] = share
            if best:
                rows = [(batch.column(0)[t].as_py(), items.ids[i], share) for (t, i), share in sorted(best.items())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["doc_id", "item_id", "in_order"])

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find benchmark items in whole documents, reworded ones included.

    ``benchmark`` has item_id and text, and may have answer, of which a document
    must then hold half of the words.  Returns doc_id, item_id and in_order,
    the share of the item's words that the document holds in order (0.7 or
    more), one row per document and item.  Word weights and latent dimensions
    come from all documents and items.

    Items of under five words are too common to tell a leak, and null texts
    have no words: neither is ever found.  An empty table gives no rows, and
    repeated rows repeat theirs.  Other columns are ignored.  What is found is
    kept in the folder that spark.checkpoint.dir names.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    answer = F.coalesce(F.col("answer").cast("string"), F.lit("")) if "answer" in benchmark.columns else F.lit("")
    items = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select(
        F.col("item_id").cast("long").alias("item_id"), "text", answer.alias("answer")
    )
    rows = [r for r in items.distinct().orderBy("item_id", "text").collect() if len(r["text"].encode().translate(PLAIN).split()) >= 5]
    none = source.sparkSession.createDataFrame([], "doc_id long, item_id long, in_order double")
    if not rows:
        return none
    path = session.new_work_dir(source.sparkSession, "leaks")
    with few_rows_a_batch(source.sparkSession, 1000):
        table = latent_table(word_sums(source), _item_sums(rows))
        for lo in range(0, len(rows), BLOCK):
            search = _search(_items(rows[lo : lo + BLOCK], table), table)
            source.mapInArrow(search, none.schema).write.mode("append").parquet(path)
    return source.sparkSession.read.schema(none.schema).parquet(path)
