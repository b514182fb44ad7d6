"""Phrase mining: the word pairs and triples of each language that stand together most firmly.

Triples are far more numerous than pairs, so they are grown best first.  A triple
can't score higher than its first pair's share of its first word allows; only pairs
whose bound reaches the score in question are grown, until the best are settled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold import session
from skyfold.llm.words import mixed, text_words

#: Lower-cases A-Z, turns what ends a piece into line ends and tabs into spaces.
PIECES = bytes(
    10 if chr(c) in ".,;:!?" or 10 <= c <= 13 else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256)
)
#: Bytes of text counted at once.
PORTION = 3 << 20
#: Scores are shares of one million.
ONE = 1_000_000
#: Bits of the sets that tell tasks which pairs to grow: so many for each pair, and at most 16 MB in all.
BITS_EACH, MOST_BITS = 16, 1 << 27
_COUNTS = "lang string, phrase string, size int, times long"


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[bytes]]]:
    """Languages and texts, cut into pieces, in portions of about PORTION bytes; longer texts are cut between pieces."""
    langs, texts, size = [], [], 0
    for batch in batches:
        for lang, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            text, lo = (value.as_py() or b"").translate(PIECES), 0
            while lo < len(text):
                hi = len(text)
                if hi - lo > PORTION:
                    hi = text.rfind(b"\n", lo, lo + PORTION) + 1 or text.find(b"\n", lo + PORTION) + 1 or hi
                langs.append(lang)
                texts.append(text[lo:hi])
                size, lo = size + hi - lo, hi
                if size >= PORTION:
                    yield langs, texts
                    langs, texts, size = [], [], 0
    if texts:
        yield langs, texts


def _words(langs: list[str], texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """The different words, each word's number among them and its piece; the languages and each word's."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    solid = (data != 10) & (data != 32)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], solid, [False]))))
    starts, offsets = edges[::2], np.concatenate(([0], np.cumsum(edges[1::2] - edges[::2])))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[solid])]).dictionary_encode()
    kinds = pa.array(langs, pa.string()).dictionary_encode()
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    return (words.dictionary, words.indices.to_numpy().astype(np.int64), np.cumsum(data == 10, dtype=np.int32)[starts],
            kinds.dictionary, kinds.indices.to_numpy().astype(np.int64)[text])


def _rows(langs: pa.Array, lang: np.ndarray, parts: list[pa.Array], times: np.ndarray) -> pa.RecordBatch:
    phrase = parts[0] if len(parts) == 1 else pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()))
    return pa.RecordBatch.from_arrays(
        [langs.take(pa.array(lang)), phrase.cast(pa.large_string()).cast(pa.string()), pa.array(np.full(len(times), len(parts), np.int32)), pa.array(times)],
        names=["lang", "phrase", "size", "times"],
    )


def _small_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words and pairs, and under size 0 all words of a language."""
    for portion in _portions(batches):
        known, word, piece, langs, lang = _words(*portion)
        if not len(word):
            continue
        totals = np.bincount(lang, minlength=len(langs))
        yield pa.RecordBatch.from_arrays(
            [langs, pa.array([""] * len(langs)), pa.array(np.zeros(len(langs), np.int32)), pa.array(totals)], names=["lang", "phrase", "size", "times"]
        )
        single, code, times = np.unique(lang * len(known) + word, return_inverse=True, return_counts=True)
        yield _rows(langs, single // len(known), [known.take(pa.array(single % len(known)))], times)
        near = piece[1:] == piece[:-1]
        pairs, times = np.unique(code[:-1][near] * len(single) + code[1:][near], return_counts=True)
        if len(pairs):
            a, b = single[pairs // len(single)], single[pairs % len(single)]
            yield _rows(langs, a // len(known), [known.take(pa.array(x % len(known))) for x in (a, b)], times)


def _pair_slots(left: np.ndarray, right: np.ndarray, bits: int) -> np.ndarray:
    """Place of each pair of word hashes in a set of ``bits`` bits."""
    return (mixed(left * np.uint64(3) + right) % np.uint64(bits)).astype(np.int64)


def _pair_set(pairs: DataFrame, bits: int) -> np.ndarray:
    """The phrases of two words as a set of bits, built in Spark."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = text_words(batch.column(0), fold_case=False)[0].reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(_pair_slots(words[:, 0], words[:, 1], bits) + 1)], names=["slot"])

    found = pairs.select(F.col("phrase").cast("binary")).mapInArrow(slots, "slot long")
    parts = found.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    out = np.zeros(bits // 8, np.uint8)
    for row in parts.collect():  # at most 16 MB in all
        part = np.frombuffer(row["bits"], np.uint8)
        lo = (row["part"] - 1) * len(part)
        out[lo : lo + len(part)] = part[: len(out) - lo]
    return out


def _triples(grown: np.ndarray, judged: np.ndarray):
    """Counts triples that begin with a pair to grow or end with a pair to judge."""

    def held(pairs: np.ndarray, slots: np.ndarray) -> np.ndarray:
        return (pairs[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _portions(batches):
            known, word, piece, langs, lang = _words(*portion)
            if len(word) < 3:
                continue
            hashes = text_words(known.cast(pa.binary()), fold_case=False)[0][word]
            slots = _pair_slots(hashes[:-1], hashes[1:], len(grown) * 8)
            at = np.flatnonzero((piece[2:] == piece[:-2]) & (held(grown, slots[:-1]) | held(judged, slots[1:])))
            if not len(at):
                continue
            # Numbers that are dense again, so that three of them fit 64 bits in two steps.
            used, code = np.unique(np.concatenate([lang[at] * len(known) + word[at + k] for k in range(3)]), return_inverse=True)
            a, b, c = np.split(code, 3)
            heads, head = np.unique(a * len(used) + b, return_inverse=True)
            triples, times = np.unique(head * len(used) + c, return_counts=True)
            pair, last = heads[triples // len(used)], used[triples % len(used)]
            parts = [used[pair // len(used)], used[pair % len(used)], last]
            yield _rows(langs, last // len(known), [known.take(pa.array(x % len(known))) for x in parts], times)

    return count


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 a² / (left right)), exact beyond 64 bits."""
    a, left, right = (F.col(c).cast("decimal(19,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(ONE).cast("decimal(7,0)"), left * right)


def _first(rows: DataFrame, limit: int) -> DataFrame:
    """The best ``limit`` rows of each language with their rank; first chosen from shares of the rows, so that no task sorts all."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = rows.withColumn("_share", F.pmod(F.hash("phrase"), F.lit(64)))
    some = share.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_share").orderBy(*order))).where(F.col("rank") <= limit)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= limit).drop("_share")


def _levels(pairs: DataFrame, wanted: int) -> dict[str, int]:
    """Per language the highest score that at least ``wanted`` pairs reach; 0 if there are fewer."""
    steps = pairs.groupBy("lang", "score").agg(F.count("*").alias("times"))  # at most a million scores
    reached = steps.withColumn("reached", F.sum("times").over(Window.partitionBy("lang").orderBy(F.desc("score"))))
    rows = reached.groupBy("lang").agg(F.max(F.when(F.col("reached") >= wanted, F.col("score"))).alias("level")).collect()
    return {r["lang"]: r["level"] or 0 for r in rows}


def top_phrases(docs: DataFrame, limit: int = 2000, least: int = 10, covered: int = 50) -> DataFrame:
    """The ``limit`` best phrases of two or three words of each language.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends;
    a phrase lies within a piece.  One that occurs a times, at least ``least``,
    and whose two parts occur l and r times, scores floor(1000000 a² / (l r)) at
    its weakest cut (the first, on ties).  A pair is dropped if a triple holds
    it in ``covered`` percent of its places or more.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score,
    by score, a and phrase.  A null lang is ``und``; null and empty texts have no
    words; repeated rows count each time; other columns are ignored; an empty
    table gives no rows.  Languages are few: one row for each reaches the
    driver.  Counts are kept in the folder that spark.checkpoint.dir names.
    """
    spark, path = docs.sparkSession, session.new_work_dir(docs.sparkSession, "phrases")
    source = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))

    def landed(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy("lang", "size", "phrase").agg(F.sum("times").alias("a")).where((F.col("a") >= least) | (F.col("size") == 0))

    small = landed(counted(source.mapInArrow(_small_phrases, _COUNTS)), "small")
    totals = small.where("size = 0").select("lang", F.col("a").alias("n"))
    words = small.where("size = 1").select("lang", "phrase", "a")
    left = words.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = words.select("lang", F.col("phrase").alias("last"), F.col("a").alias("r"))
    pairs = small.where("size = 2").select(
        "lang", "phrase", "a", F.substring_index("phrase", " ", 1).alias("first"), F.substring_index("phrase", " ", -1).alias("last")
    )
    pairs = pairs.join(left, ["lang", "first"]).join(right, ["lang", "last"])
    bound = F.floor(F.col("a") * ONE / F.col("l")) + 1  # rounded up, as the division isn't exact
    pairs = landed(pairs.select("lang", "phrase", "a", "l", "r", _score("a", "l", "r").alias("score"), bound.alias("bound")), "pairs")

    columns = ["lang", "phrase", "a", "l", "r", "score"]
    head = pairs.select("lang", F.col("phrase").alias("head"), F.col("a").alias("head_a"), F.col("l").alias("first_a"))
    tail = pairs.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("tail_a"), F.col("r").alias("last_a"))
    best, wanted, turn = None, 2 * limit, 0
    levels = _levels(pairs, wanted)
    while levels:
        # Grow every pair whose triples may reach the level, and judge every pair that does.
        level = spark.createDataFrame(list(levels.items()), "lang string, level long")
        near = pairs.join(F.broadcast(level), "lang")
        grown, judged = near.where("bound >= level"), near.where("score >= level")
        bits = min(MOST_BITS, 1 << max(18, (BITS_EACH * grown.count()).bit_length()))
        count = _triples(_pair_set(grown, bits), _pair_set(judged, bits))
        triples = counted(source.join(F.broadcast(level), "lang").select("lang", "text").mapInArrow(count, _COUNTS)).select(
            "lang", "phrase", "a", F.substring_index("phrase", " ", 2).alias("head"), F.substring_index("phrase", " ", -2).alias("tail")
        )
        cut = F.when(F.col("early") <= F.col("late"), F.struct(F.col("first_a").alias("l"), F.col("tail_a").alias("r"), F.col("early").alias("score")))
        cut = cut.otherwise(F.struct(F.col("head_a").alias("l"), F.col("last_a").alias("r"), F.col("late").alias("score")))
        triples = landed(
            triples.join(head, ["lang", "head"]).join(tail, ["lang", "tail"])
            .withColumns({"early": _score("a", "first_a", "tail_a"), "late": _score("a", "head_a", "last_a")}).withColumn("cut", cut)
            .select("lang", "phrase", "a", "cut.*", "head", "tail", "head_a", "tail_a"), f"triples-{turn}",
        )
        inside = F.explode(F.array(F.struct(F.col("head").alias("phrase"), F.col("head_a").alias("times")), F.struct(F.col("tail").alias("phrase"), F.col("tail_a").alias("times"))))
        held = triples.select("lang", "a", inside.alias("pair")).where(100 * F.col("a") >= covered * F.col("pair.times"))
        alone = judged.join(held.select("lang", "pair.phrase").distinct(), ["lang", "phrase"], "left_anti")
        reached = triples.join(F.broadcast(level), "lang").where("score >= level").select(columns).unionByName(alone.select(columns))
        found = landed(_first(reached, limit), f"best-{turn}")

        full = {r["lang"] for r in found.groupBy("lang").count().where(F.col("count") >= limit).collect()}
        settled = [lang for lang, low in levels.items() if lang in full or not low]
        part = found.where(F.col("lang").isin(settled))
        best = part if best is None else best.unionByName(part)
        wanted, turn = 4 * wanted, turn + 1
        levels = {lang: low for lang, low in _levels(pairs, wanted).items() if lang in levels and lang not in settled}
    if best is None:
        best = _first(pairs.select(columns), limit)
    return best.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
