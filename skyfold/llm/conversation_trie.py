"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

Identical conversations collapse into one weighted sequence first.  Sequences that
no longer one begins with are the leaves, and the weights of all beginnings add up
to the nodes, so the work grows with the different conversations, not with copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold import session

#: Ids in one row of an end list.
PART = 10_000
_CODED = "conv_id long, sequence binary, keys array<binary>, sizes array<int>"


@dataclass
class Trie:
    """``nodes`` has one row per different beginning; ``ends`` lists, in parts, who ends there.

    nodes: node (a 128-bit key), parent, depth, n_convs, conv_id (the smallest
    member), parent_conv_id, n_children, n_leaves and saved_tokens.
    ends: node, first (the part's smallest id) and conv_ids in ascending order.
    """

    nodes: DataFrame
    ends: DataFrame


def ordered_turns(rows: DataFrame) -> DataFrame:
    """Gather conv_id, turn, role and text into conv_id and turns, an array of role and text.

    Turns are in order, those without a number first; a null role or text is empty.
    """
    one = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.array_sort(F.collect_list(one)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(turns.alias("turns"))


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key of every beginning of each conversation, and the characters of its last text."""
    for batch in batches:
        for lo in range(0, batch.num_rows, 500):
            part = batch.slice(lo, 500)
            keys, sizes = [], []
            for turns in part.column(1).to_pylist():
                key = hashlib.blake2b(digest_size=16).digest()
                own, length = [key], [0]
                for turn in turns or []:
                    role, text = turn["role"].encode(), turn["text"].encode()
                    key = hashlib.blake2b(b"%b%d %b%b" % (key, len(role), role, text), digest_size=16).digest()
                    own.append(key)
                    length.append(len(turn["text"]))
                keys.append(own)
                sizes.append(length)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([k[-1] for k in keys], pa.binary()), pa.array(keys, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int32()))],
                names=["conv_id", "sequence", "keys", "sizes"],
            )


def _list_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows of node and conv_id into lists of at most PART ids."""
    for batch in batches:
        rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        parts = []
        for node, group in groupby(rows, key=lambda r: r[0]):
            ids = [r[1] for r in group]
            parts += [(node, ids[lo], ids[lo : lo + PART]) for lo in range(0, len(ids), PART)]
        if parts:
            columns = [pa.array(c, kind) for c, kind in zip(zip(*parts), (pa.binary(), pa.int64(), pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "first", "conv_ids"])


def build_trie(conversations: DataFrame) -> Trie:
    """Build the trie of conversations, given as conv_id and turns (role and text).

    Every different beginning, from the empty one on, is a node, and every
    conversation is a member of all its beginnings.  saved_tokens adds up, over
    a node and all below it, the characters of the last text times the members
    but one.  A conversation without turns, or with null ones, ends at the root;
    repeated rows count each; conv_id must not stand for different turns.  An empty table has no
    nodes; other columns are ignored.  Intermediate tables go to the folder
    that spark.checkpoint.dir names.
    """
    spark, path = conversations.sparkSession, session.new_work_dir(conversations.sparkSession, "trie")

    def landed(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    coded = landed(conversations.select(F.col("conv_id").cast("long"), "turns").mapInArrow(_beginnings, _CODED), "coded")
    sequences = coded.groupBy("sequence").agg(
        F.count("*").alias("n"), F.min("conv_id").alias("low"), F.first("keys").alias("keys"), F.first("sizes").alias("sizes")
    )
    sequences = landed(sequences, "sequences")
    begun = sequences.select(F.explode(F.slice("keys", 1, F.size("keys") - 1)).alias("sequence")).distinct()
    leaves = sequences.join(begun, "sequence", "left_anti").select("sequence", F.lit(True).alias("leaf"))

    steps = sequences.join(leaves, "sequence", "left").select("n", "low", "sizes", "keys", "leaf", F.posexplode("keys").alias("depth", "node"))
    steps = landed(steps.select(
        "depth", "node", F.when(F.col("depth") > 0, F.get("keys", F.col("depth") - 1)).alias("parent"), F.get("sizes", "depth").alias("size"),
        "n", "low", F.when(F.col("leaf"), F.col("low")).alias("leaf"),
    ), "steps")
    nodes = landed(steps.groupBy("node", "parent", "depth", "size").agg(
        F.sum("n").alias("n_convs"), F.min("low").alias("conv_id"), F.count("leaf").alias("n_leaves"), F.min("leaf").alias("leaf")
    ), "nodes")

    # A node's own saving is booked on one leaf below it.  Summed from a leaf upwards, and
    # then over the leaves below a node, each saving counts once for every node above it.
    own = nodes.select("leaf", "depth", F.lit(None).cast("binary").alias("node"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    ways = steps.where(F.col("leaf").isNotNull()).select("leaf", "depth", "node", F.lit(0).cast("long").alias("saved"))
    upwards = Window.partitionBy("leaf").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    saved = own.where("saved > 0").unionByName(ways).withColumn("saved", F.sum("saved").over(upwards))
    saved = saved.where(F.col("node").isNotNull()).groupBy("node").agg(F.sum("saved").alias("saved_tokens"))

    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    full = nodes.join(saved, "node").join(children, "node", "left")
    # Last, so that the many children of one node can be dealt out.
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    full = landed(full.join(above, "parent", "left").select(
        "node", "parent", "depth", "n_convs", "conv_id", "parent_conv_id", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens"
    ), "trie")

    ends = coded.select(F.col("sequence").alias("node"), "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    return Trie(full, landed(ends.mapInArrow(_list_parts, "node binary, first long, conv_ids array<long>"), "ends"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            text = ",".join(map(str, ids)).encode()
            if key == node:
                digest.update(b"," + text)
                continue
            if digest:
                done.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(text)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 per node of its whole end list, as comma-joined decimals; lists are read part by part."""
    return ends.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node binary, ends_sha256 string")


def trie_digest(trie: Trie) -> DataFrame:
    """The trie's nodes without their keys, each with the check sum of its end list."""
    nothing = hashlib.sha256(b"").hexdigest()
    return trie.nodes.join(end_digests(trie.ends), "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
    )
