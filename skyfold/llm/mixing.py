"""Mix documents so that the corpus holds each domain's tokens in target shares.

A classifier says how far each document belongs to each domain, and a rate per
document is fitted so that the expected tokens of the domains meet the targets.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold import session
from skyfold.llm.language import PASSAGE, KernelClassifier
from skyfold.llm.ngrams import share_of

#: Weight of staying near rate 1, against meeting the targets.
PULL = 0.01
ROUNDS, CLOSE = 30, 0.002


def fit_domains(docs: DataFrame, labelled: DataFrame, per_domain: int) -> KernelClassifier | None:
    """Fit the domain classifier to about ``per_domain`` labelled documents of each domain."""
    known = labelled.where(F.col("domain").isNotNull()).groupBy("doc_id").agg(F.min("domain").alias("domain"))
    share = F.lit(0.0)
    for row in known.groupBy("domain").count().collect():  # one row per domain
        share = F.when(F.col("domain") == row["domain"], min(1.0, per_domain / row["count"])).otherwise(share)
    # Bounded by per_domain, so that the texts stay where they are.
    chosen = F.broadcast(known.where(share_of(F.col("doc_id"), share)))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.ceil(F.length("text") / PASSAGE))) * PASSAGE + 1
    rows = (
        docs.select("doc_id", "text").where(F.length("text") > 0).join(chosen, "doc_id")
        .select("doc_id", "domain", F.col("text").substr(start.cast("int"), F.lit(PASSAGE)).alias("text"))
        .orderBy("doc_id", "text").collect()
    )
    return KernelClassifier.fit([r["text"] for r in rows], [r["domain"] for r in rows]) if rows else None


def _rate(steps: list[np.ndarray], domains: int) -> Column:
    """A document's rate after the given gradient steps, from 1 and never below 0."""
    rate = F.lit(1.0)
    for step in steps:
        slope = sum((F.col("posteriors")[k] * float(step[k]) for k in range(domains)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), (1 - PULL) * rate + PULL - slope)
    return rate


def fit_rates(rows: DataFrame, targets: list[float], budget: float) -> DataFrame:
    """Add rate to rows with n_tokens and posteriors, by projected-gradient least squares.

    Every round is one distributed sum of expected domain tokens.  A rate
    follows from the document's posteriors and the sums so far, so no state is
    kept between rounds.
    """
    total = rows.agg(F.sum("n_tokens")).first()[0] or 0
    wanted, steps = np.array(targets) * budget, []
    if not total:
        return rows.withColumn("rate", F.lit(1.0))

    def shares(rate: Column) -> np.ndarray:
        sums = [F.sum(F.col("n_tokens") * rate * F.col("posteriors")[k]) for k in range(len(targets))]
        return np.array(rows.agg(*sums).first(), float) / total

    natural = np.maximum(shares(F.lit(1.0)), 1e-4)
    for _ in range(ROUNDS):
        miss = shares(_rate(steps, len(targets))) - wanted
        if np.abs(miss).max() < CLOSE:
            break
        steps.append(miss / natural)
    return rows.withColumn("rate", _rate(steps, len(targets)))


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], budget: float = 1.0, per_domain: int = 500) -> DataFrame:
    """Fit how often each document should occur in the mix.

    ``labelled`` has doc_id and domain; ``targets`` gives each domain's share of
    the tokens, and ``budget`` the size of the mix relative to the corpus.
    Returns doc_id, n_tokens (words at white space), posteriors (by domain, in
    the order of ``domains``), rate (0 or more) and copies, the rate rounded up
    or down by a fixed draw per document, so that it is right on average.

    Null and empty texts have no tokens and don't move the fit.  Without any
    labelled text every rate is 1.  A domain without labels can't be met; its
    target is left out.  Repeated rows each get a row; other columns are
    ignored.  The scored documents are kept in the folder that
    spark.checkpoint.dir names.
    """
    model = fit_domains(docs, labelled, per_domain)
    domains = model.languages if model else sorted(targets)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 200):
                part = batch.slice(lo, 200)
                texts = part.column(1).to_pylist()
                values = model.scores(texts) if model else np.full((len(texts), len(domains)), 1 / len(domains))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len((t or "").split()) for t in texts], pa.int64()), pa.array(list(values), pa.list_(pa.float64()))],
                    names=["doc_id", "n_tokens", "posteriors"],
                )

    kind = "doc_id long, n_tokens long, posteriors array<double>"
    path = session.new_work_dir(docs.sparkSession, "mixing")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, kind).write.parquet(path)
    rows = docs.sparkSession.read.schema(kind).parquet(path)
    asked = [targets.get(d, 0.0) for d in domains]
    rated = fit_rates(rows, [a / sum(asked) for a in asked], budget) if model and sum(asked) else rows.withColumn("rate", F.lit(1.0))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    return rated.select(
        "doc_id", "n_tokens", F.array(*map(F.lit, domains)).alias("domains"), "posteriors", "rate",
        F.floor(F.col("rate") + draw).cast("int").alias("copies"),
    )
