"""Connected components of a link table, found by Spark in few rounds."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold import session


def _lowest_neighbours(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the least node among it and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _lowest_parents(links: DataFrame) -> DataFrame:
    """Link every node, and its smaller neighbours, to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach: columns node and component.

    ``links`` has two long columns a and b; their direction, repeats and
    self-links don't matter, nulls are dropped.  Rounds alternate between two
    rewirings that keep components whole and end in stars; each is written to the
    folder that spark.checkpoint.dir names, so a lost executor costs one round.  No node's neighbours are gathered in
    one place.
    """
    spark, path = links.sparkSession, session.new_work_dir(links.sparkSession, "components")

    def landed(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema("a long, b long").parquet(f"{path}/{name}")

    a, b = links.columns[:2]
    now = landed(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col("a") > F.col("b")).distinct(), "links")
    state = None
    for turn in count(1):
        now = landed(_lowest_parents(_lowest_neighbours(now)), f"round-{turn}")
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    leaves = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def spanning_links(near: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the same nodes as a symmetric matrix of booleans, one less than nodes per component."""
    left, out = np.ones(len(near), bool), []
    for start in range(len(near)):
        if not left[start]:
            continue
        left[start], edge = False, np.array([start])
        while len(edge):
            edge = np.flatnonzero(near[edge].any(axis=0) & left)
            left[edge] = False
            out += [(start, int(k)) for k in edge]
    return out
