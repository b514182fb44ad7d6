"""From raw documents to token files: language, copies, benchmark leaks, mix, token ids.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with
their own columns; the last one returns where each document lies in the token files.
Texts of any length are read whole.  The first stage drops null and empty texts;
later stages, given some, keep them.  An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold import session
from skyfold.llm import decontaminate, language, mixing, queries, set_join, token_files
from skyfold.sources.tables import read_table


#: Least score of a document's language.  Texts in languages never learned score near one
#: over the number of languages, here a quarter; of 10,000 others the least was 0.307.
LEAST_SURE = 0.3


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id isn't rejected."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in none of the learned languages, and those without text or letters."""
    return _without(docs, language.predict_language(docs).where(F.col("score") < LEAST_SURE))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and repeated rows once.

    Texts without words are no copies of each other.
    """
    first = _without(docs, set_join.near_duplicates(docs).where(F.col("doc_id") != F.col("component_id")))
    return first.dropDuplicates(["doc_id", "text"])


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, decontaminate.find_leaks(docs, read_table(spark, tables_dir, "benchmark")))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents as their fitted rates say; those without a doc_id have no rate and stay once."""
    rates = mixing.mixing_rates(docs, queries.labelled_domains(spark, tables_dir), queries.TARGETS, queries.BUDGET)
    copies = rates.where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    times = F.coalesce("_copies", F.when(F.col("doc_id").isNull(), 1))
    rated = docs.join(copies, "doc_id", "left").withColumn("_copies", times).where("_copies > 0")
    repeated = rated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(docs.columns)


def as_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token files and return each one's place in them."""
    path = session.new_work_dir(spark, "token-files")
    manifest = token_files.write_token_files(docs, path, queries.tokenizer_json(), queries.END_ID)
    return token_files.read_documents(manifest)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmarks),
    ("mix", mixed_to_targets),
    ("token_files", as_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to shared storage and read again."""
    docs, path = read_table(spark, tables_dir, "documents"), session.new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        done = stage(spark, docs, tables_dir)
        done.write.parquet(f"{path}/{name}")
        docs = spark.read.schema(done.schema).parquet(f"{path}/{name}")
    return docs
