"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

Similar documents are put into groups, and a token-group matrix says which
group holds which shingle.  A group is opened only for documents whose overlap
with the group's token union could still reach the similarity asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold import session
from skyfold.llm.components import components, spanning_links
from skyfold.llm.words import few_rows_a_batch, mixed, shingle_set, small_batches, text_words

#: Shingles that a document shows in the first screening, at least.
SAMPLE = 64
#: Share of the sample that must occur elsewhere.  Of 64 random shingles of a document
#: with a partner of similarity 0.8, fewer are shared once in 10^10 pairs.
SEEN = 0.4
#: Similarity keys of a document.
KEYS = 8
#: Shingles in a group, at most (a single larger document apart).
GROUP = 60_000
#: Columns of the comparison matrix held at once.
COLUMNS = 8192
#: Pairs of groups that a task takes from Spark at a time; one can have a megabyte.
PAIRS = 16


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    words, bounds = text_words(batch.column(1))
    for i in range(batch.num_rows):
        yield shingle_set(words[bounds[i] : bounds[i + 1]], size)


def _keys(tokens: np.ndarray) -> np.ndarray:
    """Hashes of three minima each, over parts of the hash range: alike for similar sets."""
    edges = np.arange(3 * KEYS, dtype=np.uint64) << np.uint64(59)
    at = np.searchsorted(tokens, edges)
    least = tokens[np.where(at < len(tokens), at, 0)].reshape(KEYS, 3)
    return mixed(least[:, 0] + least[:, 1] * np.uint64(3) + least[:, 2] * np.uint64(5)).view(np.int64)


def _levels(count: int, percent: int) -> list[tuple[int, float]]:
    """Size classes in which a set shows its sample, with the share of the hash range it covers.

    Partners can be smaller by the similarity, so a set near the lower end of its
    class also shows up in the class below.
    """
    own = int(count).bit_length() - 1
    levels = [own] + [own - 1] * (own > 0 and count * percent < 100 << own)
    return [(level, min(1.0, SAMPLE / (1 << level))) for level in levels]


def _describe(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, nodes, keys = [], [], []
            for tokens in _sets(batch, size):
                counts.append(len(tokens))
                nodes.append(int(mixed(mixed(tokens).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0]) if len(tokens) else None)
                keys.append(_keys(tokens) if len(tokens) else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "node", "keys"],
            )

    return describe


def _samples(size: int, percent: int):
    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows, seen = [], set()
            for tokens in _sets(batch, size):
                node = mixed(mixed(tokens).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0] if len(tokens) else None
                if node is None or node in seen:
                    continue
                seen.add(node)
                for level, share in _levels(len(tokens), percent):
                    shown = tokens if share == 1 else tokens[: np.searchsorted(tokens, np.uint64(share * 2.0**64))]
                    need = -(-len(shown) * percent // 100) if share == 1 else int(SEEN * len(shown))
                    rows.append(((shown & ~np.uint64(63)) | np.uint64(level), node, need))
            if rows:
                lengths = [len(r[0]) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([r[0] for r in rows]).view(np.int64)),
                     pa.array(np.repeat(np.array([r[1] for r in rows], np.int64), lengths)),
                     pa.array(np.repeat(np.array([r[2] for r in rows], np.int32), lengths))],
                    names=["token", "node", "need"],
                )

    return samples


def _tokens(size: int):
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, rows=500):
            sets = [s.view(np.int64) for s in _sets(batch, size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["member", "tokens"])

    return tokens


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sets."""
    flat = np.concatenate(left + right)
    _, code, seen = np.unique(flat, return_inverse=True, return_counts=True)
    column = np.cumsum(seen > 1) - 1
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in left + right])
    common = seen[code] > 1
    row, column = row[common], column[code[common]]
    total = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        some = slice(*np.searchsorted(column, (lo, lo + COLUMNS)))
        held = np.zeros((len(left) + len(right), COLUMNS), np.float32)
        held[row[some], column[some] - lo] = 1
        total += held[: len(left)] @ held[len(left) :].T
    return total


def _open(percent: int):
    def members(column: pa.Array, i: int) -> tuple[list[int], list[np.ndarray]]:
        own = column[i].values
        sets = own.field("tokens")
        flat, offsets = sets.values.to_numpy(zero_copy_only=False), sets.offsets.to_numpy()
        return own.field("member").to_pylist(), [flat[a:b] for a, b in zip(offsets, offsets[1:])]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                ids, left = members(batch.column(0), i)
                other, right = members(batch.column(1), i)
                sizes = np.add.outer([len(s) for s in left], [len(s) for s in right])
                near = (100 + percent) * _overlaps(left, right).astype(np.int64) >= percent * sizes
                whole = np.zeros((len(ids) + len(other),) * 2, bool)
                whole[: len(ids), len(ids) :] = near
                names = ids + other
                out += [(names[a], names[b]) for a, b in spanning_links(whole | whole.T) if names[a] != names[b]]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["a", "b"])

    return compare


def _candidates(source: DataFrame, sets: DataFrame, percent: int, size: int) -> DataFrame:
    """One document of each distinct set that may have a partner, by a sample of shingles."""
    rows = source.mapInArrow(_samples(size, percent), "token long, node long, need int")
    token = Window.partitionBy("token")
    shared = rows.withColumns({"low": F.min("node").over(token), "high": F.max("node").over(token)}).where("low < high")
    level = F.col("token").bitwiseAND(F.lit(63))
    seen = shared.groupBy("node", level.alias("level")).agg(F.count("*").alias("seen"), F.max("need").alias("need"))
    nodes = seen.where("seen >= need").select("node").distinct()
    firsts = sets.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("member"), F.first("n_shingles").alias("n"), F.min_by("keys", "doc_id").alias("keys")
    )
    return firsts.join(nodes, "node").select("member", "n", "keys")


def _grouped(members: DataFrame) -> DataFrame:
    """Put each set into the group of its most common similarity key; large groups are split."""
    keyed = members.select("member", "n", F.explode(F.array_distinct("keys")).alias("key"))
    common = keyed.groupBy("key").agg(F.count("*").alias("times"), F.sum("n").alias("total"))
    best = keyed.join(common.where("times > 1"), "key").groupBy("member").agg(F.max(F.struct("times", "key", "total")).alias("best"))
    part = F.pmod(F.xxhash64("member"), F.ceil(F.col("best.total") / GROUP))
    group = F.when(F.col("best").isNotNull(), F.xxhash64("best.key", part)).otherwise(F.xxhash64("member"))
    return members.join(best, "member", "left").select("member", "n", group.alias("grp"))


def _matrix(held: DataFrame, percent: int) -> DataFrame:
    """The token-group matrix, cut to shingles by which a first match can come.

    Of two sets with a and b shingles that are similar enough, a misses at most
    (100a - pb) / (100 + p) of b's; so, rarest shingles first, a match comes
    within as many places.  reach is what that leaves for b, at most over a group.
    """
    rows = held.select("member", "n", "grp", F.explode("tokens").alias("token"))
    rows = rows.withColumn("times", F.count("*").over(Window.partitionBy("token"))).where("times > 1")
    own = Window.partitionBy("member")
    placed = rows.withColumns({
        "place": F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("times", "token")) - 1,
    })
    reach = 100 * F.col("n") - (100 + percent) * F.col("place")
    return (
        placed.select("token", "grp", "n", reach.alias("reach"))
        .where(100 * F.col("reach") >= percent * percent * F.col("n"))
        .groupBy("token", "grp").agg(F.max("reach").alias("reach"), F.min("n").alias("least"))
    )


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Connect documents whose word shingles have a Jaccard similarity of ``percent`` or more.

    Words are lower-cased (A-Z) and split at ASCII white space.  Returns doc_id,
    n_shingles (distinct runs of ``size`` words; a shorter text is one shingle)
    and component_id, the smallest doc_id that links reach.  Null and blank
    texts have no shingles and no links; repeated rows each get a row; other
    columns are ignored.

    Equal sets are one node, so copies cost nothing more.  A first pass over a
    sample of shingles sets aside documents that share too little with any
    other, and the rest are compared exactly, group by group.  Intermediate
    tables go to the folder that spark.checkpoint.dir names.
    """
    spark, path = docs.sparkSession, session.new_work_dir(docs.sparkSession, "set-join")
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))

    def landed(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    sets = landed(source.mapInArrow(_describe(size), "doc_id long, n_shingles long, node long, keys array<long>"), "sets")
    members = landed(_grouped(_candidates(source, sets, percent, size)), "members")
    texts = source.join(members.select(F.col("member").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
    held = landed(texts.mapInArrow(_tokens(size), "member long, tokens array<long>").join(members, "member"), "held")

    matrix = landed(_matrix(held, percent), "matrix")
    other = matrix.select("token", *(F.col(c).alias(f"{c}2") for c in ("grp", "reach", "least")))
    pairs = matrix.join(other, "token").where(
        (F.col("grp") <= F.col("grp2"))
        & (F.col("reach") >= percent * F.col("least2")) & (F.col("reach2") >= percent * F.col("least"))
    ).select("grp", "grp2").distinct()
    packs = held.groupBy("grp").agg(F.collect_list(F.struct("member", "tokens")).alias("pack"))
    opened = pairs.join(packs, "grp").join(packs.select(F.col("grp").alias("grp2"), F.col("pack").alias("pack2")), "grp2")
    with few_rows_a_batch(spark, PAIRS):
        links = landed(opened.select("pack", "pack2").mapInArrow(_open(percent), "a long, b long"), "links")

    joined = components(links).select(F.col("node").alias("first"), F.col("component"))
    firsts = sets.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first"))
    named = firsts.join(joined, "first", "left").select("node", F.coalesce("component", "first").alias("component_id"))
    return sets.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
